"""The corpus operators applied to whole tables, with production settings.

Each function takes the session and the folder of the corpus tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.alignment import Pieces, align_tokenizers, weigh_links
from tripmart.llm.frames import table
from tripmart.llm.language import fit_languages, identify_languages
from tripmart.llm.licenses import scan_licenses
from tripmart.llm.mixing import mix_sources
from tripmart.llm.neighbours import nearest
from tripmart.llm.packing import pack_documents
from tripmart.llm.passages import remove_repeats
from tripmart.llm.periodic import mark_periodic_runs
from tripmart.llm.sampling import held_out
from tripmart.llm.secrets import scan_secrets
from tripmart.llm.topk import top_k
from tripmart.llm.toxicity import fit_toxicity, tag_toxicity
from tripmart.llm.url_rules import DEFAULT_RULES, judge_urls, site_rule

#: Documents with at least this toxicity count as toxic.
TOXIC = 0.3

#: How much a neighbour search relaxes the triangle inequality; keeps recall above 0.95 here.
NEIGHBOUR_FACTOR = 2.0

SITE_RULES = (
    site_rule("com", "/", "allow"), site_rule("example.com", "/en/", "block"), site_rule("www.example.com", "/en/", "allow"),
    site_rule("net", "/es/", "block"), site_rule("net", "/fr/", "block"),
)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by its URL: site rules first, then words in the URL."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, (*SITE_RULES, *DEFAULT_RULES)).select("page_id", "host", "path", "rule", "verdict", "pattern")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in the documents, one row per document and license."""
    return scan_licenses(table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn for a mixture in which small sources count up to four times."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, max_repeats=4.0).select("doc_id", "source", "pass", "block_order")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by models learnt from the labelled documents that are not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    models = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, models, keep=["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents cut and packed into sequences of 4,096 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer, end_id=2, with_ids=False)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from the labelled documents that are not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.where(~held_out(F.col("doc_id"))).join(labels, "doc_id"))
    return tag_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"), "spans")


def highest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest integer inner product for every fiftieth vector."""
    return top_k(table(spark, tables_dir, "embeddings"), "id % 50 = 0")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors by cosine for every fiftieth vector."""
    return nearest(table(spark, tables_dir, "embeddings"), "id % 50 = 0", factor=NEIGHBOUR_FACTOR)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats an earlier passage of 100 bytes or more, and a digest of the rest."""
    found = remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """How many stretches of each document repeat with a period, the longest one, and digests of all and of the text without them."""
    found = mark_periodic_runs(docs, keep=["doc_id"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), F.col("longest.length").alias("length"),
        F.col("longest.period").alias("period"), F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2(F.coalesce("collapsed_text", F.lit("")), 256).alias("collapsed_sha256"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document; a source is an owner and each of its documents a repository."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    found = scan_secrets(docs, keep=["doc_id"])
    named = lambda kinds: F.array_join(F.transform(
        F.filter("secrets", lambda s: s["kind"].isin(*kinds)), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda field, value: F.size(F.filter("secrets", lambda s: s[field] == value)).cast("long")
    base = ("assign", "access", "hex")
    return found.select(
        "doc_id", *[count("kind", kind).alias(f"n_{kind}") for kind in base], F.sha2(named(base), 256).alias("base_sha256"),
        named((*base, "key")).alias("spans"), count("status", "live").alias("n_live"), count("status", "copied").alias("n_copied"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in each document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = os.path.join(folder, "piece_bpe_32k.model")
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), pieces, keep=["doc_id"])
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = aligned.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_overlaps", "n_grouped", digest.alias("groups_sha256"), "links")
    return weigh_links(rows, len(Pieces(pieces).entries))
