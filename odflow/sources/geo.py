"""Boundary tables: GeoParquet (WKB with the 'geo' footer), GeoJSON FeatureCollections and
GeoJSON Feature text."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from odflow.functions import wkb
from odflow.operators.geometry import decode_geometry
from odflow.schema import GEOMETRY_TYPE
from odflow.session import ship_package, written

GEO_VERSION = "1.1.0"


def read_geoparquet(spark: SparkSession, uri: str, col: str = "geometry") -> DataFrame:
    """Read a boundary table and decode its WKB geometry column into the nested struct."""
    return decode_geometry(spark.read.parquet(uri), col)


def _geo_metadata(types: list[str], bbox: list[float] | None, col: str) -> bytes:
    column = {"encoding": "WKB", "geometry_types": types}
    if bbox is not None:
        column["bbox"] = bbox
    return json.dumps({"version": GEO_VERSION, "primary_column": col, "columns": {col: column}}).encode()


def arrow_filesystem(uri: str):
    """PyArrow file system and path for a Hadoop-style URI (s3a and s3n read as s3)."""
    for scheme in ("s3a://", "s3n://"):
        if uri.startswith(scheme):
            uri = "s3://" + uri[len(scheme):]
    return pafs.FileSystem.from_uri(uri)


def _write_file(batches: Iterable[pa.RecordBatch], schema: pa.Schema, folder: str, col: str) -> str:
    """Write decoded boundaries as one GeoParquet file, data and 'geo' footer together."""
    path = f"{folder}/part-{uuid.uuid4().hex}.snappy.parquet"
    fs, inner = arrow_filesystem(path)
    types: set[str] = set()
    boxes = []
    with fs.open_output_stream(inner) as out, pq.ParquetWriter(out, schema, compression="snappy") as writer:
        for batch in batches:
            i = batch.schema.get_field_index(col)
            geoms = wkb.from_arrow(batch.column(i))
            types.update(wkb.geometry_types(geoms))
            boxes.append(wkb.bbox(geoms))
            coded = batch.set_column(i, col, pa.array([wkb.encode(g) for g in geoms], pa.binary()))
            writer.write_table(pa.Table.from_batches([coded]).cast(schema))
        lows_highs = np.array([b for b in boxes if b])
        bbox = [*lows_highs[:, :2].min(axis=0).tolist(), *lows_highs[:, 2:].max(axis=0).tolist()] if len(lows_highs) else None
        writer.add_key_value_metadata({"geo": _geo_metadata(sorted(types), bbox, col)})
    return path


def _clear(spark: SparkSession, uri: str) -> None:
    """Empty a dataset's folder by Spark's overwrite: a partitioned write of no rows leaves no file."""
    nothing = spark.createDataFrame([], "part int, value string")
    nothing.write.mode("overwrite").partitionBy("part").text(uri)


def _publish(fs: pafs.FileSystem, staged: str, target: str, previous: str) -> bool:
    """Put the folder of new files in the place of ``target`` and keep the old one as ``previous``.

    Both are moved as wholes. If the second move fails, the old table goes back, so readers find one
    whole table or the other. Returns whether there was an old table.
    """
    there = fs.get_file_info(target).type != pafs.FileType.NotFound
    if there:
        fs.move(target, previous)
    try:
        fs.move(staged, target)
    except BaseException:
        if there:
            fs.move(previous, target)
        raise
    return there


def _append(fs: pafs.FileSystem, staged: str, target: str, names: list[str]) -> None:
    """Add new files to a table; after an error, those that were added already are taken back."""
    fs.create_dir(target, recursive=True)
    added = []
    try:
        for name in names:
            fs.move(f"{staged}/{name}", f"{target}/{name}")
            added.append(name)
    except BaseException:
        for name in added:
            fs.move(f"{target}/{name}", f"{staged}/{name}")
        raise


def write_geoparquet(df: DataFrame, uri: str, col: str = "geometry", mode: str = "overwrite") -> None:
    """Write a boundary table as GeoParquet: WKB in a binary column and a 'geo' footer naming it as
    the primary column with its encoding, geometry types and bounding box.

    Each task writes one complete file to a hidden folder beside the target. Files of failed tasks are
    taken out, and the folder then changes places with the target, so a failed job or an error of the
    storage leaves the old table whole. After an error of the storage
    the new files stay in the hidden folder.
    ``mode`` is 'overwrite' or 'append'. The storage must be able to rename folders.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    spark = df.sparkSession
    decoded = df if isinstance(df.schema[col].dataType, T.StructType) else decode_geometry(df, col)
    ship_package(spark)
    stored = T.StructType([T.StructField(f.name, T.BinaryType() if f.name == col else f.dataType) for f in df.schema])
    schema = to_arrow_schema(stored)
    parent, _, name = uri.rstrip("/").rpartition("/")
    staging = f"{parent}/.{name}-{uuid.uuid4().hex}"
    fs, target = arrow_filesystem(uri.rstrip("/"))
    staged = arrow_filesystem(staging)[1]
    fs.create_dir(staged, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            yield pa.RecordBatch.from_pydict({"path": [_write_file(chain([first], batches), schema, staging, col)]})

    try:
        # One path per written file.
        files = [r.path for r in decoded.mapInArrow(run, "path string").collect()]
    except BaseException:
        fs.delete_dir(staged)
        raise
    if mode == "overwrite":
        files = files or [_write_file([], schema, staging, col)]
    names = [path.rpartition("/")[2] for path in files]
    for info in fs.get_file_info(pafs.FileSelector(staged)):
        if info.base_name not in names:
            fs.delete_file(info.path)
    if mode == "append":
        _append(fs, staged, target, names)
        fs.delete_dir(staged)
    elif _publish(fs, staged, target, f"{staged}-previous"):
        _clear(spark, f"{staging}-previous")


def geo_metadata(uri: str) -> dict | None:
    """The parsed 'geo' footer of one GeoParquet file, or None."""
    fs, inner = arrow_filesystem(uri)
    with fs.open_input_file(inner) as fh:
        meta = pq.read_metadata(fh).metadata or {}
    raw = meta.get(b"geo")
    return json.loads(raw) if raw else None


# Feature and FeatureCollection schemas with the geometry coordinates kept as raw JSON text,
# parsed by geometry type afterwards.
def _feature_schema(properties: T.StructType | None) -> T.StructType:
    props = properties if properties is not None else T.MapType(T.StringType(), T.StringType())
    return T.StructType(
        [
            T.StructField("type", T.StringType()),
            T.StructField("properties", props),
            T.StructField(
                "geometry",
                T.StructType(
                    [T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]
                ),
            ),
        ]
    )


VERTEX = T.ArrayType(T.DoubleType())
LINE = T.ArrayType(VERTEX)
LINES = T.ArrayType(LINE)


def _parts_of(kind: Column, coordinates: Column) -> Column:
    """Decoded parts from GeoJSON coordinates; an empty point has no vertex."""
    point = F.from_json(coordinates, VERTEX)
    vertex = F.when(F.size(point) > 0, F.array(point)).otherwise(F.array().cast(LINE))
    return (
        F.when(kind == "Point", F.array(F.array(vertex)))
        .when(kind == "LineString", F.array(F.array(F.from_json(coordinates, LINE))))
        .when(kind == "Polygon", F.array(F.from_json(coordinates, LINES)))
        .when(kind == "MultiPoint", F.transform(F.from_json(coordinates, LINE), lambda v: F.array(F.array(v))))
        .when(kind == "MultiLineString", F.transform(F.from_json(coordinates, LINES), lambda line: F.array(line)))
        .when(kind == "MultiPolygon", F.from_json(coordinates, T.ArrayType(LINES)))
    )


def _features_to_rows(features: DataFrame, properties: T.StructType | None) -> DataFrame:
    g = F.col("geometry")
    unknown = F.raise_error(F.concat(F.lit("unsupported GeoJSON geometry type: "), g["type"]))
    parts = F.coalesce(_parts_of(g["type"], g["coordinates"]), unknown.cast(GEOMETRY_TYPE["parts"].dataType))
    geometry = F.when(g["type"].isNotNull(), F.struct(g["type"].alias("type"), parts.alias("parts")))
    if properties is not None:
        props = [F.col("properties")[f.name].alias(f.name) for f in properties.fields]
    else:
        props = [F.col("properties")]
    return features.select(*props, geometry.cast(GEOMETRY_TYPE).alias("geometry"))


def _feature_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: whole collection files to one text per feature."""
    for batch in batches:
        for text in batch.column(0):
            features = json.loads(text.as_py())["features"]
            for at in range(0, len(features), 1000):
                yield pa.RecordBatch.from_pydict({"value": [json.dumps(f) for f in features[at : at + 1000]]})


#: The most characters that a collection may have around its features for its lines to be read apart.
FRAME_CHARS = 10_000


def _sorted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: tells lines that hold one whole feature from those around the features."""

    def is_feature(line: str) -> bool:
        if not (line.startswith("{") and line.endswith("}")):
            return False
        try:
            return json.loads(line).get("type") == "Feature"
        except json.JSONDecodeError:
            return False

    for batch in batches:
        lines = [x.as_py().strip() for x in batch["value"]]
        feature = [is_feature(x.removesuffix(",")) for x in lines]
        comma = [x.endswith(",") for x in lines]
        texts = [x.removesuffix(",") if f else x[: FRAME_CHARS + 1] for x, f in zip(lines, feature, strict=True)]
        columns = [batch["file"], batch["place"], pa.array(texts), pa.array(feature), pa.array(comma)]
        yield pa.RecordBatch.from_arrays(columns, ["file", "place", "value", "feature", "comma"])


def _encloses_features(opening: str, closing: str) -> bool:
    """Whether two texts are a whole collection when its features are put between them."""
    try:
        collection = json.loads(opening + closing)
    except json.JSONDecodeError:
        return False
    return collection.get("features") == [] and re.search(r'"features"\s*:\s*\[\s*\Z', opening) is not None


def _files_with_feature_lines(lines: DataFrame) -> DataFrame:
    """The files whose features have a line each, with commas between them and nothing else."""
    spans = lines.groupBy("file").agg(
        F.expr("min(place) filter (where feature)").alias("first"),
        F.expr("max(place) filter (where feature)").alias("last"),
        F.expr("max(place) filter (where feature and not comma)").alias("open_end"),
        F.count_if(F.expr("feature and not comma")).alias("open_ends"),
        F.expr("sum(length(value)) filter (where not feature)").alias("around"),
    )
    likely = spans.where(f"open_ends = 1 and open_end = last and around <= {FRAME_CHARS}")
    frame = lines.where("not feature and value != ''").join(likely.select("file", "first", "last"), "file")

    def text(condition: str) -> Column:
        pieces = F.array_sort(F.collect_list(F.when(F.expr(condition), F.struct("place", "value"))))
        return F.array_join(F.transform(pieces, lambda piece: piece["value"]), "\n")

    return (
        frame.groupBy("file")
        .agg(text("place < first").alias("opening"), text("place > last").alias("closing"),
             F.count_if(F.expr("place > first and place < last")).alias("between"))
        .where("between = 0")
        .where(F.udf(_encloses_features, T.BooleanType(), useArrow=False)("opening", "closing"))
        .select("file")
    )


def read_geojson(spark: SparkSession, uri: str, properties: T.StructType | None = None) -> DataFrame:
    """Read GeoJSON FeatureCollection files into one row per feature.

    ``properties`` become top-level columns (or one map column when no schema is given), and the
    geometry becomes the nested struct. A file must hold exactly one collection: a second document
    behind it, or a geometry collection, fails the job.

    Most programs write each feature on a line of its own. Such a file is split over many tasks,
    however large it is; its lines are sorted out once, into the session's work folder. A file with
    any other layout is read whole by one task.
    """
    ship_package(spark)
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    source = spark.read.text(uri)
    numbered = source.select("value", F.col("_metadata.file_path").alias("file"), place.alias("place"))
    schema = "file string, place struct<block: bigint, line: bigint>, value string, feature boolean, comma boolean"
    lines = written(numbered.mapInArrow(_sorted_lines, schema), "geojson-lines")
    split = [r.file for r in _files_with_feature_lines(lines).collect()]
    texts = lines.where(F.col("feature") & F.col("file").isin(split)).select("value")
    if len(split) < len(source.inputFiles()):
        whole = spark.read.text(uri, wholetext=True).where(~F.col("_metadata.file_path").isin(split)).select("value")
        texts = texts.union(whole.mapInArrow(_feature_texts, "value string"))
    feature = F.from_json("value", _feature_schema(properties)).alias("feature")
    return _features_to_rows(texts.select(feature).select("feature.*"), properties)


def read_geojson_lines(spark: SparkSession, uri: str, properties: T.StructType | None = None) -> DataFrame:
    """Read newline-delimited GeoJSON, one Feature per line, into one row per feature.

    The files split like any JSON-lines input, so a large boundary set spreads over many tasks.
    This is the format ``write_geojson_lines`` writes.
    """
    raw = spark.read.schema(_feature_schema(properties)).json(uri)
    return _features_to_rows(raw, properties)


def to_geojson(boundaries: DataFrame, properties: list[str], key: str | None = None) -> DataFrame:
    """One GeoJSON Feature text per boundary row, with ``properties`` and the geometry, or JSON null
    for a null geometry.

    Built with Spark's JSON writer, whose doubles round-trip exactly.
    """
    g = F.col("geometry")
    kind, first = g["type"], F.lit(0)
    # Empty geometry has an empty list of coordinates.
    part = F.coalesce(F.get(g["parts"], first), F.array().cast(LINES))
    line = F.coalesce(F.get(part, first), F.array().cast(LINE))
    vertex = F.coalesce(F.get(line, first), F.array().cast(VERTEX))

    def written(coordinates: Column) -> Column:
        return F.to_json(F.struct(kind.alias("type"), coordinates.alias("coordinates")))

    geometry_json = (
        F.when(g.isNull(), F.lit("null"))
        .when(kind == "Point", written(vertex))
        .when(kind == "LineString", written(line))
        .when(kind == "Polygon", written(part))
        .when(kind == "MultiPoint", written(F.transform(g["parts"], lambda p: p[0][0])))
        .when(kind == "MultiLineString", written(F.transform(g["parts"], lambda p: p[0])))
        .otherwise(written(g["parts"]))
    )
    props = F.to_json(F.struct(*[F.col(p) for p in properties]), {"ignoreNullFields": "false"})
    feature = F.concat(
        F.lit('{"type":"Feature","properties":'), props, F.lit(',"geometry":'), geometry_json, F.lit("}")
    )
    keys = [key] if key else []
    return boundaries.select(*keys, feature.alias("feature"))


def write_geojson_lines(features: DataFrame, uri: str, mode: str = "overwrite") -> None:
    """Write Feature texts as newline-delimited GeoJSON, one feature per line."""
    features.select("feature").write.mode(mode).text(uri)
