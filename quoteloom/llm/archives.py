"""WARC archives of web pages, written as plain files by Spark's text writer and read back in splits.

A payload may itself hold ``WARC/1.0``, so every place with these bytes is
only a candidate for a record. Each candidate names its successor by its
header and length. Where each one's successor is simply the next candidate,
all are records; in the other files, jumps from the file's start tell
records from bytes inside payloads. The jumps are joins over places alone, and
each record's pieces are put together by themselves, so no task holds a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.plans.storage import new_output_dir, written

MAGIC = "WARC/1.0\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
FIELDS = {"page_id": "Page-ID", "url": "WARC-Target-URI", "record_type": "WARC-Type", "refers_to": "Refers-To-Page-ID", "declared_bytes": "Payload-Length", "declared_digest": "WARC-Payload-Digest"}


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: five hexadecimal digits make four letters."""
    digest = F.sha1(data)
    groups = [F.conv(F.substring(digest, 5 * g + 1, 5), 16, 10).cast("int") for g in range(8)]
    return F.concat(*(F.substring(F.lit(BASE32), F.shiftright(v, shift).bitwiseAND(31) + 1, F.lit(1)) for v in groups for shift in (15, 10, 5, 0)))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes a record per row of page_id, url and html to files in ``folder``, which must not exist.

    Of pages with equal payloads the one with the largest page_id is a
    response; smaller ones, and rows without a page_id beside it, revisit it
    and carry no payload. Repeated rows of that page are responses too. A null
    html is an empty payload, a null url or page_id leaves its field out, and
    an empty table gives a folder without records.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html")).withColumn("digest", F.sha1("html"))
    copies = pages.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1 and kept is not null")
    # Stored, so that the planner knows its size and moves the pages only where it is large.
    copies = written(pages.sparkSession, copies, "repeated_pages")
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
    revisits = F.coalesce(F.col("kept") > F.coalesce("page_id", F.col("kept") - 1), F.lit(False))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    payload = F.when(revisits, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit(MAGIC),
        field("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:sha1:"), F.sha1(F.concat_ws(" ", "page_id", "digest")), F.lit(">"))),
        field("WARC-Target-URI", url),
        field("Page-ID", F.col("page_id")),
        field("WARC-Profile", F.when(revisits, PROFILE)),
        field("Refers-To-Page-ID", F.when(revisits, F.col("kept"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html")))),
        field("Payload-Length", F.octet_length("html")),
        F.lit("Content-Type: text/html; charset=utf-8\r\n"),
        field("Content-Length", F.octet_length(payload)),
        F.lit("\r\n"), payload, F.lit("\r\n\r"),  # the writer ends each row with the last line feed
    )
    pages.join(copies, "digest", "left").select(record.alias("value")).write.text(folder)


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("head", rf"(?:^|\r\n){name}: ([^\r\n]*)", 1), F.lit(""))


def _with_head(pieces: DataFrame) -> DataFrame:
    """Adds the header, the declared length and the size that header and length give the record after its magic bytes."""
    pieces = pieces.withColumn("head", F.substring_index("value", "\r\n\r\n", 1)).withColumn("length", _field("Content-Length").cast("long"))
    return pieces.withColumn("size", F.octet_length("head") + 4 + F.col("length") + 4)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Reads a folder of archives: page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest.

    Lengths and digests are of the full payload: taken from the payload itself
    for responses, and from the header for revisits, whose payload is null.
    """
    found = spark.read.option("lineSep", MAGIC).text(folder)
    found = found.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"))
    candidates = _with_head(found)
    regular = F.coalesce(F.col("size") == F.octet_length("value"), F.lit(False)) | (F.col("value") == "")
    irregular = written(spark, candidates.where(~regular).select("path").distinct(), "archive_files")
    records = candidates.join(irregular, "path", "left_anti").where("value <> ''").select("value", "head", "length")
    if not irregular.isEmpty():
        tangled = written(spark, found.join(irregular, "path", "left_semi"), "archive_pieces")
        records = records.union(_with_head(_joined_records(tangled)).select("value", "head", "length"))
    payload = F.expr("substring(cast(value as binary), octet_length(head) + 5, cast(coalesce(length, 0) as int))").cast("string")
    records = records.withColumns({name: _field(key) for name, key in FIELDS.items()}).withColumn("payload", payload)
    full = ~F.col("record_type").eqNullSafe("revisit")
    return records.select(
        F.col("page_id").cast("long"), "url", "record_type", F.col("refers_to").cast("long"), F.when(full, F.col("payload")).alias("payload"),
        F.when(full, F.octet_length("payload")).otherwise(F.col("declared_bytes")).cast("long").alias("payload_bytes"),
        F.when(full, base32_sha1(F.col("payload"))).otherwise(F.substring("declared_digest", 6, 32)).alias("payload_digest"),
    )


def _before_block(pieces: DataFrame, total: Column) -> DataFrame:
    """The total over the earlier blocks of each block's file, from one row per block."""
    blocks = pieces.groupBy("path", "block").agg(total.alias("total"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn("sum_before", F.sum("total").over(earlier)).withColumn("max_before", F.max("total").over(earlier)).drop("total")


def reachable(places: DataFrame) -> DataFrame:
    """Of rows with path, at and end, those that jumps from at to end visit, from the smallest place of each path on."""
    spark = places.sparkSession
    first = places.groupBy("path").agg(F.min("at").alias("first"))
    steps = places.join(first, "path").select("path", "at", F.col("end").alias("jump"), (F.col("at") == F.col("first")).alias("seen"))
    steps = written(spark, steps, "archive_jumps")
    while not (ahead := steps.where("seen").select("path", F.col("jump").alias("at")).join(steps.where("not seen"), ["path", "at"], "left_semi")).isEmpty():
        # Each round doubles the jumps' length.
        further = steps.select("path", F.col("at").alias("jump"), F.col("jump").alias("next"))
        steps = steps.join(ahead.withColumn("hit", F.lit(True)), ["path", "at"], "left").join(further, ["path", "jump"], "left")
        steps = written(spark, steps.select("path", "at", F.col("next").alias("jump"), (F.col("seen") | F.col("hit").isNotNull()).alias("seen")), "archive_jumps")
    return places.join(steps.where("seen").select("path", "at"), ["path", "at"], "left_semi")


def _joined_records(pieces: DataFrame) -> DataFrame:
    """Each record's text after its magic bytes, put together from the pieces between all magic bytes."""
    spark = pieces.sparkSession
    sizes = _with_head(pieces).select("path", "block", "place", "size", (F.octet_length("value") + len(MAGIC)).cast("long").alias("width"))
    so_far = Window.partitionBy("path", "block").orderBy("place")
    at = F.coalesce("sum_before", F.lit(0)) + F.sum("width").over(so_far) - F.col("width") - len(MAGIC)  # of the magic bytes before the piece
    places = sizes.join(_before_block(sizes, F.sum("width")), ["path", "block"]).withColumn("at", at).where("at >= 0")
    places = written(spark, places.select("path", "block", "place", "at", (F.col("at") + len(MAGIC) + F.col("size")).alias("end")), "archive_places")
    starts = reachable(places.select("path", "at", "end")).select("path", "at", F.col("at").alias("start"), F.coalesce("end", "at").alias("stop"))
    marked = places.join(starts, ["path", "at"], "left")
    # Starts and stops both grow along a file, so the largest so far are those of the piece's record.
    for name in ("start", "stop"):
        before = _before_block(marked, F.max(name)).select("path", "block", F.col("max_before").alias("before"))
        marked = marked.join(before, ["path", "block"], "left").withColumn(f"of_{name}", F.greatest("before", F.max(name).over(so_far))).drop("before")
    parts = marked.where("at = of_start or at < of_stop").select("path", "block", "place", "at", "of_start").join(pieces, ["path", "block", "place"])
    ordered = F.array_sort(F.collect_list(F.struct("at", "value")))
    return parts.groupBy("path", "of_start").agg(F.array_join(ordered["value"], MAGIC).alias("value"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives the whole ``pages`` table and reports the records that the files hold."""
    folder = new_output_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
