import os


from pricecast.plans import listings
from tests.compare import spark_rows

# Uploaded file lines made up for the test: a byte-order mark, CRLF endings,
# a quoted note holding commas, NA and empty cells, a headerless file, names
# that collide after repair, and an empty last line.
LINES = [
    ("a.csv", 1, "﻿id,Lot.Size, Note ,price\r"),
    ("a.csv", 2, '1,2.5,"big, sunny",100\r'),
    ("a.csv", 3, '2,,"quoted ""x""",200.5\r'),
    ("a.csv", 4, "3,1e3,plain,300\r"),
    ("a.csv", 5, ""),
    ("d.csv", 1, "n,note,price"),
    ("d.csv", 2, '3,"a ""b"", c",7'),
    ("d.csv", 3, '1,"ends with \\",5'),
    ("b.csv", 1, "Lot.Size,Lot-Size,target"),
    ("b.csv", 2, "1,NA,5"),
    ("c.csv", 1, "831,5,1,2.5,5"),
    ("c.csv", 2, "9999999999,4,2,3.5,6"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, line string")


def test_listing_csv_round_trip_is_exact(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    source = spark.read.parquet(f"{tables}/listings.parquet")
    path = os.path.join(scratch, "landed")
    listings.land_listing_csv(spark, tables, path)
    back = listings.land_listing_csv(spark, tables, path)
    assert spark_rows(back, digits=17) == spark_rows(source, digits=17)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) >= 1
