"""Corpus jobs over ``<data_dir>/<table>.parquet``, each returning its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import filter_orders, infilling, main_text, mixing, pieces, quality, repeats, secrets, simhash, token_files, topk, toxicity
from lectern.llm.frames import stored
from lectern.session import new_workspace, table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(id_col: str, folds: int, fold: int):
    """Whether a row belongs to the fold kept for testing, by the CRC of its id's digits."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest id of its near-duplicate group: which
    documents say the same thing with few words changed."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents outside the
    test fold: which documents are worth keeping."""
    docs, test = table(spark, data_dir, "documents"), held_out("doc_id", 5, 0)
    model = quality.learn_quality(docs.where(~test), table(spark, data_dir, "labels"))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_weight(place: int) -> float:
    """Weights 3, 1, 2 in turn."""
    return (3.0, 1.0, 2.0)[place % 3]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes, at one and a half
    times the corpus and no source more than twice."""
    sized = stored(table(spark, data_dir, "documents").select("doc_id", "source", mixing.count_words(F.col("text")).alias("size")),
                   "document-sizes")
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, part: total + part["words"])
    return mixing.mix_sources(sized, source_weight).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def _span_text(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, with a digest of the basic kinds' spans."""
    found = table(spark, data_dir, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    counts = [F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) AS long) AS n_{kind}") for kind in kinds]
    base = F.filter("found", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *counts, F.sha2(_span_text(base), 256).alias("base_sha256"),
                        _span_text(F.col("found")).alias("spans"))


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.
    """
    return with_pieces(spark, table(spark, data_dir, "documents"), model_file).select("doc_id", "ids", "n_ids", "decoded")


def with_pieces(spark: SparkSession, docs: DataFrame, model_file: str | None = None) -> DataFrame:
    model = pieces.load_pieces(spark, model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = docs.withColumn("ids", pieces.encoded(F.col("text"), model))
    return coded.withColumns({"n_ids": F.size("ids").cast("long"), "decoded": pieces.decoded(F.col("ids"), model)})


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every stored page."""
    text = main_text.main_text_column(F.col("html"))
    return (table(spark, data_dir, "pages").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the highest inner product, on
    components rounded down to 1/1024."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    sound = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    vectors = table(spark, data_dir, "embeddings").where(sound).select("vec_id", whole.alias("embedding"))
    return topk.best_products(vectors, F.col("vec_id") % 100 == 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document from its nearest labelled examples outside the test fold,
    with those examples as evidence."""
    docs, test = table(spark, data_dir, "documents"), held_out("doc_id", 3, 1)
    index = toxicity.learn_toxicity(docs.where(~test), table(spark, data_dir, "labels"))
    judged = docs.select("doc_id", test.alias("held_out"), toxicity.toxicity_column(F.col("text"), index).alias("found"))
    return judged.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
                         "found.evidence")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files, each ended by id 0, and list from the files where each
    document lies, with a checksum of its ids.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    tokenizer = token_files.load_tokenizer(
        spark, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)
    path = new_workspace(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), tokenizer, path)
    return token_files.documents_in_files(spark, path)


def checked_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, source, text_key) with one condition for each filter a text can fail.

    ``short``: under 200 words. ``repetitive``: under half its words are distinct. ``capitals``:
    over 2% of its characters are A-Z. ``symbols``: it holds any of #$%&*|.
    """
    spaces = " \t\n\x0b\x0c\r"
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(spaces))
    words = F.split(bare, f"[{spaces}]+")
    n_words = F.when(bare == "", 0).otherwise(F.size(words))
    return docs.select(
        "doc_id", "source", F.unhex(F.sha2(text, 256)).alias("text_key"), (n_words < 200).alias("short"),
        (100 * F.size(F.array_distinct(words)) < 50 * n_words).alias("repetitive"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text)).alias("capitals"),
        text.rlike("[#$%&*|]").alias("symbols"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from each source in every order they could run in, and
    how many good and toxic documents go with it.

    A to D are the conditions of ``checked_texts`` in turn, E fails repeated texts.
    """
    labels = table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad"))
    rows = checked_texts(table(spark, data_dir, "documents")).join(labels, "doc_id", "left")
    failures = dict(zip("ABCD", map(F.col, ("short", "repetitive", "capitals", "symbols"))))
    counts = filter_orders.failure_counts(rows, F.col("source"), failures, repeats="E",
                                          flags={"good_lost": F.col("good"), "toxic_lost": F.col("bad")})
    return filter_orders.filter_orders(counts, "ABCDE")


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: where it is cut, and checksums of the result
    and of the text rebuilt from it."""
    moved = table(spark, data_dir, "documents").select("doc_id", infilling.middle_moved(F.col("text"), F.col("doc_id")).alias("moved"))
    back = infilling.restored(F.col("moved.output"), F.col("moved.form"))
    return moved.select("doc_id", F.col("moved.n_chars").alias("n"), "moved.form", "moved.prefix_chars", "moved.middle_chars",
                        F.sha2("moved.output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes and more that occur
    elsewhere too, as counts and a checksum."""
    docs = repeats.without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                       F.sha2("repeats.kept", 256).alias("kept_sha256"))
