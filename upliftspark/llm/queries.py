"""Corpus queries that run each operator with production settings on a data directory's tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from upliftspark.functions.sql import project
from upliftspark.llm import bpe, language_id
from upliftspark.llm.alignment.encoding import TokenizerPair
from upliftspark.llm.alignment.fragments import align_tokens
from upliftspark.llm.alignment.links import groups_digest, score_links, with_links
from upliftspark.llm.chat import compute_conversation_digests, format_conversations
from upliftspark.llm.clustering import cluster_vectors
from upliftspark.llm.decontamination import find_benchmark_items
from upliftspark.llm.embedding_dedup import find_embedding_components
from upliftspark.llm.expressions import literal_frame
from upliftspark.llm.fingerprints import to_hex, estimate_jaccard, with_fingerprint
from upliftspark.llm.jaccard import find_jaccard_clusters
from upliftspark.llm.licenses import build_license_catalogue, scan_licenses
from upliftspark.llm.pii.candidates import CERTAIN_GENERATORS
from upliftspark.llm.pii.detector import default_detector, find_personal_data
from upliftspark.llm.span_dedup import remove_repeated_spans
from upliftspark.llm.successors import with_next_row
from upliftspark.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from upliftspark.sources.tables import read_table, stored

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# Selects the 20% of documents held out from language identification training.
HELD_OUT = "nvl(crc32(STRING(doc_id)) % 5 = 0, FALSE)"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as text, plus counts and a digest of ``certain`` spans."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = find_personal_data(
        read_table(spark, data_dir, "documents"), default_detector(spark)
    )
    count_exprs = {
        f"n_{kind}": f"BIGINT(size(filter(pii_spans, s -> s.kind = '{kind}')))"
        for kind, *_ in CERTAIN_GENERATORS
    }
    return project(
        docs,
        "doc_id",
        **count_exprs,
        base_sha256=f"sha2({format_spans_sql('filter(pii_spans, s -> s.certain)')}, 256)",
        spans=format_spans_sql("pii_spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and best match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    max_similarity = "nvl(array_max(matches.similarity), 0D)"
    return project(
        find_benchmark_items(docs, benchmark),
        "doc_id",
        contaminated="size(matches) > 0",
        n_items="BIGINT(size(matches))",
        best_item=f"get(filter(matches, m -> m.similarity = {max_similarity}), 0).item_id",
        best_similarity=max_similarity,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, highest-precedence matching rule and allow/block verdict."""
    rules = literal_frame(spark, URL_RULES, "host string, path string, verdict string")
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def chat_round_trip(
    spark: SparkSession,
    data_dir: str,
    extra_turns: Sequence[tuple[int, int, str, str]] = (),
) -> DataFrame:
    """Return round-trip digests of each conversation's windows, including ``extra_turns``."""
    turns = read_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    if extra_turns:
        schema = "conv_id long, turn long, role string, text string"
        turns = turns.union(literal_frame(spark, extra_turns, schema))
    return compute_conversation_digests(format_conversations(turns))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count (cosine similarity >= 0.95), component and ``kept`` flag."""
    return find_embedding_components(read_table(spark, data_dir, "embeddings"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links (5-word shingle Jaccard similarity >= 0.8) and cluster."""
    return find_jaccard_clusters(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences and notices in each document, with their starting line numbers."""
    match_strings = (
        "transform(matches, m -> concat_ws(':', m.license_id, m.scope, m.line))"
    )
    return project(
        scan_licenses(
            read_table(spark, data_dir, "documents"), build_license_catalogue(spark)
        ),
        "doc_id",
        "has_license",
        licenses="array_join(licenses, ',')",
        matches=f"array_join({match_strings}, ',')",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = language_id.fit_dictionaries(docs.filter(f"NOT {HELD_OUT}"))
    predictions = language_id.identify_language(docs, dictionaries)
    held_out_expr = f"{HELD_OUT} AS held_out"
    return project(
        predictions, "doc_id", held_out_expr, "lang_pred", "score", "rejected"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return project(
        bpe.encode_documents(docs, bpe.Vocabulary.load(rank_file), round_trip=True),
        "doc_id",
        n_tokens="BIGINT(size(token_ids))",
        ids_sha256="sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, plus removal counts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and estimated Jaccard similarity to the next one by id."""
    docs = with_fingerprint(read_table(spark, data_dir, "documents"))
    return with_next_row(docs.select("doc_id", "fingerprint"), ["fingerprint"]).select(
        "doc_id",
        to_hex("fingerprint").alias("fingerprint"),
        estimate_jaccard("fingerprint", "next_fingerprint").alias("near_next"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's k-means cluster (k = 40, five iterations) with inertia metrics."""
    assignments, clusters = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digest = "sha2(concat_ws(',', CAST(centroid AS array<string>)), 256)"
    clusters = project(
        clusters, "cluster", "cluster_inertia", "inertia", centroid_sha256=digest
    )
    joined = assignments.join(broadcast(clusters), "cluster")
    return joined.select(*assignments.columns, *clusters.columns[1:])


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizers: TokenizerPair | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by frequency."""
    docs = read_table(spark, data_dir, "documents")
    aligned = stored(
        align_tokens(docs, tokenizers or TokenizerPair.load()), "alignments"
    )
    scored = score_links(with_links(aligned.withColumn("digest", groups_digest())))
    return project(scored, "* EXCEPT (digest)", groups_sha256="digest")
