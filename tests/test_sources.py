"""Round trips through each reader and writer, in a fresh folder per test."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflow.operators.geometry import decode_geometry
from odflow.schema import DISTRICT_POINTS_SCHEMA, GEOMETRY_TYPE, SURVEY_SCHEMA
from odflow.sources import geo
from odflow.sources import tables as tb
from odflow.sources.storage import storage_report


def test_read_table_declares_and_checks_schema(spark, data_root, scratch):
    uri = tb.table_uri(f"{data_root}/sf0.001", "migration_records")
    df = tb.read_table(spark, uri, SURVEY_SCHEMA)
    assert df.schema == SURVEY_SCHEMA or [f.name for f in df.schema] == [f.name for f in SURVEY_SCHEMA]
    narrow = spark.read.parquet(uri).drop("caste")
    narrow.write.parquet(f"{scratch}/narrow")
    with pytest.raises(tb.SchemaMismatch):
        tb.read_table(spark, f"{scratch}/narrow", SURVEY_SCHEMA)
    wrong = spark.read.parquet(uri).withColumn("hh_id", F.col("hh_id").cast("string"))
    wrong.write.parquet(f"{scratch}/wrong")
    with pytest.raises(tb.SchemaMismatch):
        tb.read_table(spark, f"{scratch}/wrong", SURVEY_SCHEMA)
    extra = spark.read.parquet(uri).withColumn("note", F.lit("x"))
    extra.write.parquet(f"{scratch}/extra")
    assert tb.read_table(spark, f"{scratch}/extra", SURVEY_SCHEMA).columns[-1] == "note"


def test_write_table_replaces_and_keeps_values(spark, data_root, scratch):
    src = tb.load(spark, f"{data_root}/odd", "migration_records")
    target = f"{scratch}/out"
    tb.write_table(src, target)
    tb.write_table(src, target)
    back = tb.read_table(spark, target, SURVEY_SCHEMA)
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    footer_files = glob.glob(f"{target}/*.parquet")
    assert footer_files and all(".snappy." in os.path.basename(f) for f in footer_files)


def test_csv_with_null_tokens_and_inferred_types(spark, scratch):
    path = f"{scratch}/points.csv"
    # Made-up place names for the test.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("district_name,state_name,lat,lon\n")
        fh.write('"Kōra (East)",Māla-Tir,NA,71.5\n')
        fh.write("Dun,Māla-Tir,12.25,NaN\n")
        fh.write(",Māla-Tir,13,72\n")
    df = tb.read_csv(spark, path)
    assert dict(df.dtypes) == {"district_name": "string", "state_name": "string", "lat": "double", "lon": "double"}
    rows = sorted(df.collect(), key=lambda r: (r.district_name is not None, r.district_name or ""))
    assert rows[0].district_name is None and rows[0].lat == 13.0
    assert rows[2].district_name == "Kōra (East)" and rows[2].lat is None
    assert rows[1].lon is None
    typed = tb.read_csv(spark, path, DISTRICT_POINTS_SCHEMA)
    assert typed.schema == DISTRICT_POINTS_SCHEMA or typed.dtypes == df.dtypes


def test_integer_csv_column_becomes_bigint(spark, scratch):
    path = f"{scratch}/codes.csv"
    with open(path, "w") as fh:
        fh.write("code,name\n1,a\nNA,b\n30000000000,c\n")
    assert dict(tb.read_csv(spark, path).dtypes)["code"] == "bigint"


def test_geoparquet_round_trip_with_footer(spark, data_root, scratch):
    shapes = decode_geometry(tb.load(spark, f"{data_root}/sf0.001", "district_shapes"))
    target = f"{scratch}/gp"
    geo.write_geoparquet(shapes, target)
    geo.write_geoparquet(shapes, target)
    files = glob.glob(f"{target}/*.parquet")
    assert files
    for f in files:
        meta = geo.geo_metadata(f)
        assert meta["primary_column"] == "geometry"
        assert meta["columns"]["geometry"]["encoding"] == "WKB"
    back = geo.read_geoparquet(spark, target)
    assert back.count() == shapes.count()
    assert back.exceptAll(shapes).count() == 0


def test_geojson_feature_text_round_trips(spark, data_root, scratch):
    shapes = decode_geometry(tb.load(spark, f"{data_root}/sf0.001", "district_shapes"))
    feats = geo.to_geojson(shapes, ["district_code", "district_name", "state_name"], "district_code")
    by_code = {r.district_code: r for r in shapes.collect()}
    for r in feats.limit(50).collect():
        doc = json.loads(r.feature)
        src = by_code[r.district_code]
        assert doc["type"] == "Feature"
        assert doc["properties"] == {
            "district_code": src.district_code, "district_name": src.district_name, "state_name": src.state_name
        }
        if src.geometry is None:
            assert doc["geometry"] is None
        elif src.geometry.type == "Polygon":
            assert doc["geometry"]["coordinates"] == [list(map(list, ring)) for ring in src.geometry.parts[0]]
        else:
            assert doc["geometry"]["coordinates"] == [[list(map(list, ring)) for ring in p] for p in src.geometry.parts]
    target = f"{scratch}/lines"
    geo.write_geojson_lines(feats, target)
    assert spark.read.text(target).count() == shapes.count()


def test_geojson_collections_read_back(spark, data_root, scratch):
    shapes = decode_geometry(tb.load(spark, f"{data_root}/sf0.001", "district_shapes"))
    feats = geo.to_geojson(shapes, ["district_code", "district_name", "state_name"])
    body = feats.agg(F.concat_ws(",", F.collect_list("feature")).alias("b")).first().b
    path = f"{scratch}/all.geojson"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"type": "FeatureCollection", "features": [' + body + "]}")
    props = T.StructType(
        [T.StructField("district_code", T.LongType()), T.StructField("district_name", T.StringType()),
         T.StructField("state_name", T.StringType())]
    )
    back = geo.read_geojson(spark, path, props)
    assert back.count() == shapes.count()
    assert back.exceptAll(shapes).count() == 0


def test_storage_report_counts_bytes(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    os.makedirs(src)
    os.makedirs(out)
    with open(f"{src}/a.csv", "w") as fh:
        fh.write("x" * 100)
    with open(f"{src}/_SUCCESS", "w") as fh:
        fh.write("")
    with open(f"{out}/b.parquet", "w") as fh:
        fh.write("y" * 40)
    row = storage_report(spark, [("t", src, out)]).first()
    assert (row.source_files, row.output_files, row.source_bytes, row.output_bytes, row.saved) == (1, 1, 100, 40, 60)
    assert row.ratio == pytest.approx(0.4)


def test_geojson_lines_round_trip(spark, data_root, scratch):
    shapes = decode_geometry(tb.load(spark, f"{data_root}/odd", "district_shapes"))
    props = T.StructType(
        [T.StructField("district_code", T.LongType()), T.StructField("district_name", T.StringType()),
         T.StructField("state_name", T.StringType())]
    )
    geo.write_geojson_lines(geo.to_geojson(shapes, [f.name for f in props]), f"{scratch}/lines")
    back = geo.read_geojson_lines(spark, f"{scratch}/lines", props)
    assert back.count() == shapes.count()
    assert back.exceptAll(shapes).count() == 0 and shapes.exceptAll(back).count() == 0


def mixed_features():
    """Features of every geometry type, made up for the tests."""
    features = [
        {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]},
        {"type": "Polygon", "coordinates": []},
        {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]]]},
        {"type": "Point", "coordinates": [71.5, 12.25]},
        {"type": "Point", "coordinates": []},
        {"type": "LineString", "coordinates": [[0, 0], [1, 1]]},
        {"type": "MultiPoint", "coordinates": [[0, 0], [1, 1]]},
        {"type": "MultiLineString", "coordinates": [[[0, 0], [1, 1]]]},
        None,
    ]
    return [{"type": "Feature", "properties": {"n": n}, "geometry": g} for n, g in enumerate(features)]


def test_all_geometry_types_survive_a_conversion(spark, scratch):
    features = mixed_features()
    with open(f"{scratch}/mixed.geojson", "w") as fh:
        json.dump({"type": "FeatureCollection", "features": features}, fh)
    schema = T.StructType([T.StructField("n", T.LongType())])
    geo.write_geoparquet(geo.read_geojson(spark, f"{scratch}/mixed.geojson", schema), f"{scratch}/out")
    back = geo.read_geoparquet(spark, f"{scratch}/out")
    texts = {r.n: json.loads(r.feature) for r in geo.to_geojson(back, ["n"], "n").collect()}
    assert [texts[n] for n in range(len(features))] == features
    (file,) = glob.glob(f"{scratch}/out/*.parquet")
    column = geo.geo_metadata(file)["columns"]["geometry"]
    assert column["geometry_types"] == sorted({f["geometry"]["type"] for f in features if f["geometry"]})
    assert column["bbox"] == [0.0, 0.0, 71.5, 12.25]


def test_one_large_collection_file_is_read_by_many_tasks(spark, scratch):
    """Features on lines of their own, made up for the test, are split; all other layouts still read whole."""
    features = [{"type": "Feature", "properties": {"n": n}, "geometry": {"type": "Point", "coordinates": [n, 1]}} for n in range(5000)]
    lines = ",\n".join(json.dumps(f) for f in features)
    frame = '{"type": "FeatureCollection", "name": "a [b]",\n"features": [\n%s\n],\n"note": "]}"}\n'
    layouts = {
        "lines": frame % lines,
        "pairs": frame % lines.replace(",\n", ", ", 1),
        "indented": json.dumps({"type": "FeatureCollection", "features": features}, indent=1),
        "other list": '{"old": [\n%s\n],\n"features": []}' % lines,
        "one": frame % json.dumps(features[0]),
        "none": frame % "",
    }
    schema = T.StructType([T.StructField("n", T.LongType())])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        found = {}
        for name, text in layouts.items():
            path = f"{scratch}/{name}.geojson"
            with open(path, "w") as fh:
                fh.write(text)
            found[name] = sorted(r.n for r in geo.read_geojson(spark, path, schema).collect())
        rows = geo.read_geojson(spark, f"{scratch}/lines.geojson", schema)
        assert rows.select(F.spark_partition_id()).distinct().count() > 1
        together = geo.read_geojson(spark, f"{scratch}/*.geojson", schema).count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    everything = list(range(5000))
    assert found == {"lines": everything, "pairs": everything, "indented": everything, "other list": [], "one": [0], "none": []}
    assert together == 15001


@pytest.mark.parametrize("broken", ["\n{}", "missing comma"])
def test_broken_collection_of_feature_lines_fails(spark, scratch, broken):
    lines = [json.dumps(f) for f in mixed_features()]
    text = '{"features": [\n' + (",\n".join(lines) if broken != "missing comma" else "\n".join(lines)) + "\n]}"
    with open(f"{scratch}/broken.geojson", "w") as fh:
        fh.write(text + ("" if broken == "missing comma" else broken))
    with pytest.raises(Exception, match="Extra data|delimiter"):
        geo.read_geojson(spark, f"{scratch}/broken.geojson").count()


def test_second_document_in_a_collection_file_fails(spark, scratch):
    collection = json.dumps({"type": "FeatureCollection", "features": mixed_features()})
    with open(f"{scratch}/two.geojson", "w") as fh:
        fh.write(collection + "\n" + collection)
    with pytest.raises(Exception, match="Extra data"):
        geo.read_geojson(spark, f"{scratch}/two.geojson").count()


@pytest.mark.parametrize("mode", ["overwrite", "append"])
def test_geoparquet_table_is_whole_after_an_error_at_any_move(spark, scratch, monkeypatch, mode):
    target = f"{scratch}/shapes"

    def shapes(names):
        rows = [(n, ("Point", [[[[1.0, 2.0]]]])) for n in names]
        return spark.createDataFrame(rows, T.StructType([T.StructField("name", T.StringType()), T.StructField("geometry", GEOMETRY_TYPE)]))

    def names():
        return sorted(r.name for r in spark.read.parquet(target).select("name").collect())

    class Failing:
        """A file system whose n-th move fails once."""

        def __init__(self, fs, at):
            self.fs, self.left = fs, at

        def __getattr__(self, name):
            return getattr(self.fs, name)

        def move(self, source, to):
            self.left -= 1
            if self.left == 0:
                raise OSError("storage is gone")
            self.fs.move(source, to)

    geo.write_geoparquet(shapes("abc").repartition(3, "name"), target)
    files = len(glob.glob(f"{target}/*.parquet"))
    plain = geo.arrow_filesystem
    for at in (1, 2):
        with monkeypatch.context() as m:
            failing = Failing(plain(target)[0], at)
            m.setattr(geo, "arrow_filesystem", lambda uri: (failing, plain(uri)[1]) if uri == target else plain(uri))
            with pytest.raises(OSError):
                geo.write_geoparquet(shapes("defghij").repartition(4, "name"), target, mode=mode)
        assert names() == ["a", "b", "c"] and len(glob.glob(f"{target}/*.parquet")) == files
    geo.write_geoparquet(shapes("de"), target, mode=mode)
    assert names() == (["d", "e"] if mode == "overwrite" else ["a", "b", "c", "d", "e"])


def test_failed_geoparquet_write_leaves_the_target_as_it_was(spark, data_root, scratch):
    shapes = decode_geometry(tb.load(spark, f"{data_root}/sf0.001", "state_shapes"))
    target = f"{scratch}/gp"
    geo.write_geoparquet(shapes, target)
    before = sorted(os.listdir(target))
    broken = shapes.repartition(4).withColumn(
        "state_code", F.when(F.col("state_code") > 5, F.raise_error(F.lit("stopped"))).otherwise(F.col("state_code"))
    )
    with pytest.raises(Exception, match="stopped"):
        geo.write_geoparquet(broken, target)
    assert sorted(os.listdir(target)) == before and os.listdir(scratch) == ["gp"]
    geo.write_geoparquet(shapes, target)
    assert geo.read_geoparquet(spark, target).count() == shapes.count()


def test_empty_geoparquet_table_reads_back(spark, data_root, scratch):
    shapes = decode_geometry(tb.load(spark, f"{data_root}/sf0.001", "state_shapes"))
    geo.write_geoparquet(shapes.limit(0), f"{scratch}/none")
    assert geo.read_geoparquet(spark, f"{scratch}/none").count() == 0


def test_csv_fields_keep_their_line_breaks(spark, scratch):
    with open(f"{scratch}/places.csv", "w") as file:
        file.write('name,n\n"two\nlines",1\nplain,2\n')
    assert sorted(tuple(r) for r in tb.read_csv(spark, f"{scratch}/places.csv").collect()) == [("plain", 2), ("two\nlines", 1)]
