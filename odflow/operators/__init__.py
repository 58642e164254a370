"""DataFrame operators: preparation, filters, flows, places, options, periods, geometry, quality."""
