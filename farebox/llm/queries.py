"""Runnable jobs over a folder of tables: documents, labels, embeddings, pages.

Each function takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import exact_dedup, fingerprints, jaccard, line_dedup, mixing, pieces, quality, token_counts
from farebox.llm import token_files, vector_codes, vectors, warc, whitening
from farebox.session import folder_uri, new_run_folder, stored

GOOD = 0.3  # the lowest score of a document that counts as good
WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(key: str = "doc_id"):
    """Whether a document is kept from fitting: a fifth of all, by its id."""
    return F.crc32(F.encode(F.col(key).cast("string"), "UTF-8")) % 5 == 0


def fitted_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """The quality model of the labelled documents that are not held out."""
    return quality.fit_quality(docs, table(spark, data_dir, "labels").where(~_held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, and whether it was held out from fitting."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, fitted_quality(spark, docs, data_dir))
    return scored.select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies and the number of its direct links."""
    return jaccard.join_similar(table(spark, data_dir, "documents")).drop("text_key")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return piece_digests(table(spark, data_dir, "documents"))


def piece_digests(docs: DataFrame) -> DataFrame:
    coded = pieces.encode_and_decode(docs)
    return coded.select(
        "doc_id",
        (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_shared_lines(docs)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3 and three epochs at most takes of each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counts = token_counts.count_tokens(table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the one of them that stays."""
    return exact_dedup.find_copies(table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages as compressed WARC files and lists what the files hold."""
    folder = folder_uri(new_run_folder(spark, "warc"))
    manifest = warc.write_archives(table(spark, data_dir, "pages"), folder)
    return warc.read_archives(manifest).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with the number of near copies and the component they form."""
    return vectors.link_vectors(table(spark, data_dir, "embeddings"))


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes all documents into compressed token files and lists what the files hold."""
    folder = folder_uri(new_run_folder(spark, "tokens"))
    manifest = token_files.write_tokens(table(spark, data_dir, "documents"), folder)
    return token_files.read_documents(manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as 16 bytes, its squared error, and the errors that its label's embeddings sum up to."""
    coded, codebooks = vector_codes.compress_vectors(table(spark, data_dir, "embeddings"), keep=("label",))
    coded = stored(coded, "compressed-vectors")
    # Written first, so that Spark can split the rows of a frequent label.
    by_label = stored(coded.groupBy("label").agg(F.try_sum("error").alias("label_error")), "label-errors")
    same = coded["label"].eqNullSafe(by_label["label"])
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    return coded.join(by_label, same).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, before and after the end of each is overwritten by the next one's beginning."""
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("fingerprint", fingerprints.fingerprint("text"))
    paired = fingerprints.with_next(docs, "doc_id", "text", "fingerprint")
    n_chars = F.char_length("text")
    changed = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.left("text", n_chars - changed), F.left("next.text", changed))
    paired = paired.withColumns({"n_chars": n_chars.cast("long"), "edited": edited})
    paired = paired.withColumn("edited_fingerprint", fingerprints.fingerprint("edited"))
    return paired.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprints.as_text("fingerprint").alias("fingerprint"),
        fingerprints.as_text("edited_fingerprint").alias("edited_fingerprint"),
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next.fingerprint").alias("near_next"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str, components: int = 8) -> DataFrame:
    """Every embedding's whitened coordinates, one row for each, with figures that tell how far to trust them."""
    rows = table(spark, data_dir, "embeddings").where(whitening.usable())
    rows = rows.select("vec_id", F.transform(vector_codes.scaled("embedding", 1024), lambda x: x.cast("long") + 100_000).alias("x"))
    fitted = whitening.fit_whitening(rows, components, "x")
    if fitted is None:
        return spark.createDataFrame([], WHITENED)
    sums = [total for _, total in sorted(rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect())]
    square = lambda total, x: (total + (x * x)).cast("decimal(38,0)")
    off = F.zip_with("x", F.lit(sums), lambda x, total: (x * fitted.count - total).cast("decimal(19,0)"))
    found = whitening.whiten(rows, fitted, "x").select(
        "vec_id", F.aggregate(off, F.lit(0).cast("decimal(38,0)"), square).try_cast("long").alias("deviation"), "whitened"
    )
    found = stored(found, "whitened")
    at = range(len(fitted.variances))
    off = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j)) for i in at for j in at if i <= j]
    worst = found.select(F.greatest(*off, F.lit(None), F.lit(None))).first()[0]
    shares = (fitted.variances / fitted.total_variance).tolist() if fitted.total_variance else [None] * len(at)
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
        F.lit(shares).cast("array<double>")[F.col("at")].alias("explained"),
        F.lit(worst).cast("double").alias("identity_error"),
    )
