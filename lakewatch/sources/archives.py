"""Routing allow-listed CSV members of downloaded geolocation zip archives to the geo tables.

Archives are scanned with Spark's ``binaryFile`` source, one row per archive, so many
archives are opened in parallel; a small pandas step lists each archive's members,
keeps the allow-listed ones (matched by base name, in any folder) and emits their
lines.  Each routed table is then parsed from its lines with its own header.
"""

from __future__ import annotations

import io
import os
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.session import ship_package

# Archive member base names and the geo table each one feeds.
GEO_MEMBERS = {
    "GeoLite2-City-Blocks-IPv4.csv": "geo_city_blocks",
    "GeoLite2-City-Locations-en.csv": "geo_city_locations",
    "GeoLite2-Country-Locations-en.csv": "geo_countries",
    "GeoLite2-ASN-Blocks-IPv4.csv": "geo_asn_blocks",
}

ROUTED_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def _members(batches, members: dict):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    table = members.get(os.path.basename(info.filename))
                    if table is None or info.is_dir():
                        continue
                    with zf.open(info) as fh:
                        text = io.TextIOWrapper(fh, encoding="utf-8", newline="")
                        for i, line in enumerate(text, start=1):
                            out.append((path, table, i, line.rstrip("\r\n")))
                            if len(out) >= 50000:
                                yield pd.DataFrame(out, columns=["archive", "table", "line_no", "line"])
                                out = []
        if out:
            yield pd.DataFrame(out, columns=["archive", "table", "line_no", "line"])


def read_geo_archives(spark: SparkSession, archive_dir: str, members: dict | None = None) -> DataFrame:
    """Lines of every allow-listed member of the zip archives under ``archive_dir``, routed to a table."""
    ship_package(spark)
    members = members or GEO_MEMBERS
    zips = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(archive_dir).select("path", "content")
    return zips.mapInPandas(lambda it: _members(it, members), ROUTED_SCHEMA)


def unpack_geo_archives(spark: SparkSession, archive_dir: str, folder: str, members: dict | None = None) -> DataFrame:
    """Unpacks all archives once, into one folder for each table below ``folder``, and returns the stored lines.

    Each table is then read from its own folder, without touching the archives again.
    """
    read_geo_archives(spark, archive_dir, members).write.mode("overwrite").partitionBy("table").parquet(folder)
    return spark.read.schema(ROUTED_SCHEMA).parquet(folder)


def routed_table(routed: DataFrame, table: str) -> DataFrame:
    """One routed table parsed as comma-separated text with its header; all columns are strings."""
    rows = routed.filter(F.col("table") == table)
    header = rows.filter(F.col("line_no") == 1).select("line").limit(1).collect()
    if not header:
        return rows.sparkSession.createDataFrame([], T.StructType([]))
    names = pd.read_csv(io.StringIO(header[0].line), nrows=0).columns.tolist()
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    body = rows.filter(F.col("line_no") > 1)
    parsed = body.select(F.from_csv("line", schema.simpleString(), {"nullValue": ""}).alias("r"))
    return parsed.select("r.*")
