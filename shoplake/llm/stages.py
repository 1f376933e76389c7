"""Pipeline stages that turn raw documents into packed training sequences, with their production settings.

Each stage takes a Spark session, the previous stage's output and the corpus data directory. All but the
last preserve their input columns. Any model or statistics a stage needs are fitted on its own input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.language import LETTER, train_language_model, with_language
from shoplake.llm.packing import pack_best_fit
from shoplake.llm.personal_data import find_personal_data, redacted
from shoplake.llm.pieces import WordTokenizer, chunk_documents
from shoplake.llm.quality_rules import build_language_references, with_quality_verdict
from shoplake.llm.similarity_join import remove_near_duplicates
from shoplake.llm.tables import get_tokenizer_path

# Set below 0.5 to keep texts that contain a long quotation in a second language.
MIN_LANGUAGE_SCORE = 0.4

SEQUENCE_TOKENS = 2048
SEQUENCE_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and a `row` struct of all input columns, so columns added by operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules. Null and empty texts are dropped; duplicate rows get the same result."""
    return (
        with_quality_verdict(_wrap_row_in_struct(docs), build_language_references(docs))
        .filter("kept")
        .select("row.*")
    )


def drop_unidentified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep rows confidently identified as one of the labelled languages, and fill null `lang` with the prediction.

    Null texts and texts without letters are dropped. If no row is labelled, there is no model and all other rows are
    kept. Duplicate rows get the same result.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER))
    identified = with_language(_wrap_row_in_struct(docs), model).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    labelled = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return identified.select(labelled.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, Jaccard similarity of at least 0.8).

    Duplicate rows are reduced to one. Rows without an id or without words belong to no cluster and are kept.
    """
    return remove_near_duplicates(docs, width=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace personal data with placeholders and recompute `n_chars`. All rows are kept, and null texts stay null."""
    cleaned = redacted(docs, find_personal_data(docs))
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Chunk and pack documents, returning (doc_id, piece, start, length, ids_crc32, sequence_id, offset) per chunk.

    A null or empty text produces only the end-of-document token. Duplicate rows are packed separately.
    """
    tokenizer = WordTokenizer(get_tokenizer_path(SEQUENCE_VOCABULARY))
    chunks = chunk_documents(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pack_best_fit(chunks.drop("token_ids"), SEQUENCE_TOKENS)
