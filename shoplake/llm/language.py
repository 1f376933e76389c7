"""Language identification with a byte-level convolutional network trained on the corpus's own labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.byte_network import ByteNetwork, NetworkSettings
from shoplake.llm.columnar import Columns, with_computed_columns
from shoplake.llm.tables import text_or_empty

UNDETERMINED = "und"
LETTER = r"\p{L}"

_HASH_BUCKETS = 1 << 52


@dataclass(frozen=True)
class LanguageModel:
    """A network and its class labels. Without labeled texts, `languages` is empty and `network` is None."""

    languages: list[str]
    network: ByteNetwork | None


def train_language_model(
    docs: DataFrame,
    max_texts: int = 12_000,
    excerpt_length: int = 600,
    settings: NetworkSettings = NetworkSettings(),
) -> LanguageModel:
    """Train a model on rows with a non-null `lang` and at least one letter in `text`.

    Samples at most `max_texts` distinct texts, stratified equally by language, and takes `excerpt_length`
    characters from a pseudo-random offset in each. Sampling is based on text hashes, so it is independent of
    row order and task retries, and duplicate texts count only once.
    """
    sample = sorted(
        _sample_excerpts(
            docs.filter(F.col("lang").isNotNull()), max_texts, excerpt_length
        ).collect()
    )
    if not sample:
        return LanguageModel([], None)
    languages = sorted({row.lang for row in sample})
    lang_to_index = {lang: i for i, lang in enumerate(languages)}
    network = ByteNetwork(len(languages), settings)
    excerpts = pc.utf8_lower(pa.array([row.excerpt for row in sample]))
    network.fit(excerpts, np.array([lang_to_index[row.lang] for row in sample]))
    return LanguageModel(languages, network)


def _sample_excerpts(
    labeled_df: DataFrame, max_texts: int, excerpt_length: int
) -> DataFrame:
    texts_df = labeled_df.filter(F.col("text").rlike(LETTER)).select(
        "lang", text_or_empty().alias("text")
    )
    lang_counts = (
        texts_df.groupBy("lang").agg(F.approx_count_distinct("text")).collect()
    )
    rate_entries = [
        F.lit(value)
        for lang, count in lang_counts
        for value in (lang, max_texts / len(lang_counts) / max(count, 1))
    ]
    sample_rate = F.create_map(*rate_entries).cast("map<string, double>")[F.col("lang")]
    start = (
        F.pmod(
            F.hash("text"), F.greatest(F.length("text") - excerpt_length + 1, F.lit(1))
        )
        + 1
    )
    sample_key = (
        F.pmod(F.xxhash64("lang", "text"), F.lit(_HASH_BUCKETS))
        / _HASH_BUCKETS
        / sample_rate
    )
    excerpts_df = texts_df.select(
        "lang",
        F.substring("text", start, excerpt_length).alias("excerpt"),
        sample_key.alias("draw"),
    )
    return excerpts_df.filter("draw < 1").distinct().orderBy("draw").limit(max_texts)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and its confidence `score` (0 to 1), predicted from `text` alone.

    The score is the language's mean probability over windows covering the full text, so a bilingual text scores
    about 0.5. Ties are broken alphabetically. Null texts and texts without letters get `und` with score 0, as do
    all texts if the model has no languages. Duplicate rows get identical predictions, and no shuffle is
    required.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def predict(texts: pa.Array) -> Columns:
        probs = model.network.classify(pc.utf8_lower(texts))
        has_letter = pc.match_substring_regex(texts, LETTER)
        return {
            "lang_pred": pc.if_else(
                has_letter,
                pa.array(model.languages).take(probs.argmax(axis=1)),
                UNDETERMINED,
            ),
            "score": pc.if_else(has_letter, probs.max(axis=1).round(4), 0.0),
        }

    return with_computed_columns(
        docs, text_or_empty(), "lang_pred string, score double", predict
    )
