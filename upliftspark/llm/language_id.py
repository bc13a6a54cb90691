"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary built from sample text. A text compresses best
with the dictionary of its own language, and the margin over the second best measures confidence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import regex
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from upliftspark.functions.sql import aggregate, with_columns
from upliftspark.llm.batches import map_texts
from upliftspark.llm.frames import with_struct_fields
from upliftspark.runtime import collect_bounded, create_small_dataframe
from upliftspark.sources import files
from upliftspark.sources.tables import read_table, get_table_path, write_table

DICTIONARIES_TABLE = "language_dictionaries"
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, rejected: boolean>"

# Oversample by this factor so that the target sample size is almost always reached.
OVERSAMPLING = 4

# Zstandard leaves a chunk uncompressed unless the savings exceed its table overhead, so short texts
# would have the same size in every language. Padding each chunk with zeros always saves enough.
PADDING = bytes(64)


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for dictionary fitting and language prediction.

    A dictionary holds up to ``dictionary_bytes`` of whole texts from a sample of ``sample_texts``.
    Together with ``max_languages``, these bound the size of the sample and the broadcast model.
    Texts are compressed in chunks of ``piece_bytes``, since a long text would act as its own
    dictionary. A prediction is rejected if the relative margin between the two smallest compressed
    sizes is below ``min_margin``.
    """

    sample_texts: int = 1_000
    dictionary_bytes: int = 512 * 1024
    max_languages: int = 200
    piece_bytes: int = 2_048
    level: int = 5
    min_margin: float = 0.02


def fit_dictionaries(
    labelled_df: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    label_column: str = "lang",
    text_column: str = "text",
) -> dict[str, bytes]:
    """Build a dictionary per language by sampling the distinct texts with the smallest hashes.

    Shorter texts in the sample are selected first, since many short texts cover more vocabulary
    than a few long ones. Texts are never truncated, and the shortest is included even if it exceeds
    the dictionary size limit.

    Sampling is independent of row order and duplicates. Rows with a null label or no letters are
    ignored, and empty input gives no dictionaries. Raises an error if there are more than
    ``max_languages`` labels.
    """
    valid_df = labelled_df.select(
        col(label_column).cast("string").alias("lang"),
        col(text_column).cast("string").alias("text"),
    ).filter(col("lang").isNotNull() & col("text").rlike(LETTER.pattern))
    valid_df = with_columns(
        valid_df, draw="shiftrightunsigned(xxhash64(text), 11) / pow(2, 53)"
    )

    target_count = OVERSAMPLING * (settings.sample_texts + 8)
    rates = aggregate(
        valid_df, "lang", rate=f"{target_count} / approx_count_distinct(draw)"
    )
    rates = collect_bounded(rates, "The list of languages", settings.max_languages)
    rates = create_small_dataframe(
        labelled_df.sparkSession, rates, "lang string, rate double"
    )

    oversampled_df = (
        valid_df.join(broadcast(rates), "lang").filter("draw < rate").distinct()
    )
    sample_df = with_columns(
        oversampled_df,
        position="row_number() OVER (PARTITION BY lang ORDER BY draw, text)",
    ).filter(f"position <= {settings.sample_texts}")
    length_window = "OVER (PARTITION BY lang ORDER BY octet_length(text), position)"
    selected_df = with_columns(
        sample_df, filled=f"sum(octet_length(text) + 1) {length_window} - 1"
    ).filter(f"filled <= greatest({settings.dictionary_bytes}, octet_length(text))")

    texts_by_lang = defaultdict(list)
    for row in sorted(selected_df.select("lang", "position", "text").collect()):
        texts_by_lang[row.lang].append(row.text)
    return {lang: "\n".join(texts).encode() for lang, texts in texts_by_lang.items()}


def save_dictionaries(
    spark: SparkSession, dictionaries: Mapping[str, bytes], data_dir: str
) -> None:
    """Write dictionaries to ``data_dir`` for use with an unlabelled corpus."""
    df = create_small_dataframe(
        spark, dictionaries.items(), "lang string, content binary"
    )
    write_table(df, data_dir, DICTIONARIES_TABLE)


def load_dictionaries(
    spark: SparkSession, data_dir: str, settings: LanguageSettings = LanguageSettings()
) -> dict[str, bytes]:
    """Load dictionaries from ``data_dir``, or return an empty dict if none were saved."""
    if not files.exists(spark, get_table_path(data_dir, DICTIONARIES_TABLE)):
        return {}
    df = read_table(spark, data_dir, DICTIONARIES_TABLE).select("lang", "content")
    return dict(collect_bounded(df, "The list of languages", settings.max_languages))


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    settings: LanguageSettings = LanguageSettings(),
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its confidence margin ``score`` (0 to 1) and a ``rejected`` flag.

    Texts are lowercased and compressed in full, without a shuffle. Ties resolve to the language
    that sorts first, with score 0. If there is only one language, the baseline is compression
    without a dictionary. If a text is null or has no letters, or there are no dictionaries, the
    prediction is ``und`` and rejected. Duplicate rows are preserved, empty input gives empty
    output, and existing columns with the same names as the outputs are overwritten.
    """
    return with_struct_fields(
        docs, _build_prediction_column(docs, dictionaries, settings, text_column)
    )


def drop_unidentified(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    settings: LanguageSettings = LanguageSettings(),
    text_column: str = "text",
) -> DataFrame:
    """Filter out rows that ``identify_language`` rejects, leaving the rest unchanged."""
    return docs.filter(
        ~_build_prediction_column(docs, dictionaries, settings, text_column)["rejected"]
    )


def _build_prediction_column(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    settings: LanguageSettings,
    text_column: str,
) -> Column:
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    return map_texts(
        _CompressionClassifier(broadcast_dicts, settings).predict,
        text_column,
        PREDICTION_SCHEMA,
    )


class _CompressionClassifier:
    def __init__(self, dictionaries: Broadcast, settings: LanguageSettings) -> None:
        self.dictionaries = dictionaries
        self.settings = settings

    def predict(self, texts: list[str]) -> list[tuple[str, float, bool]]:
        return [self._predict_one(text) for text in texts]

    def _predict_one(self, text: str) -> tuple[str, float, bool]:
        if not (self._compressors and LETTER.search(text)):
            return UNDETERMINED, 0.0, True
        data = text.lower().encode()
        chunk_size = self.settings.piece_bytes
        chunks = [
            data[i : i + chunk_size] + PADDING for i in range(0, len(data), chunk_size)
        ]

        def get_compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            total_bytes = sum(map(len, map(compressor.compress, chunks)))
            return max(total_bytes - len(chunks) * self._empty_piece_bytes, 1)

        (best_size, lang), *others = sorted(
            (get_compressed_size(compressor), lang)
            for lang, compressor in self._compressors
        )
        baseline_size = (
            others[0][0] if others else get_compressed_size(self._compressor(b""))
        )
        margin = max(1 - best_size / baseline_size, 0.0)
        return lang, margin, margin < self.settings.min_margin

    @cached_property
    def _empty_piece_bytes(self) -> int:
        """Per-chunk header and padding overhead, excluded from margins as language-independent."""
        return len(self._compressor(b"").compress(PADDING))

    @cached_property
    def _compressors(self) -> list[tuple[str, zstandard.ZstdCompressor]]:
        contents = self.dictionaries.value.items()
        return [
            (lang, self._compressor(text.decode().lower().encode()))
            for lang, text in contents
        ]

    def _compressor(self, content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        return zstandard.ZstdCompressor(
            self.settings.level,
            dictionary,
            write_content_size=False,
            write_dict_id=False,
        )
