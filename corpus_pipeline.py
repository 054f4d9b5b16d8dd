"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Null and empty texts are treated as non-toxic and as duplicates of each other, and
contribute nothing to the mix. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.corpus import columns_except, read_corpus
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.near_duplicates import drop_near_duplicates
from fleetlens.llm.pieces import encode_documents
from fleetlens.llm.queries import TRAINING_MIX, toxicity_model
from fleetlens.llm.substrings import remove_repeated_passages
from fleetlens.llm.toxicity import score_toxicity
from fleetlens.session import materialize


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's inputs and pack non-text columns in ``rest`` to prevent overwrites."""
    passthrough = F.struct(*columns_except(docs, ["text"]))
    return docs.select("doc_id", "text", *required_cols, passthrough.alias("rest"))


def _restore_input_columns(
    docs: DataFrame, result_df: DataFrame, edited: bool = False
) -> DataFrame:
    """Unpack a result to the schema of ``docs``, recomputing ``n_chars`` if the text was edited."""
    updated_cols = {"text": F.col("text")}
    if edited:
        updated_cols["n_chars"] = F.char_length("text")
    return result_df.select(
        *[
            updated_cols.get(field.name, F.col("rest")[field.name])
            .cast(field.dataType)
            .alias(field.name)
            for field in docs.schema.toNullable()
        ]
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by the model trained on the labelled corpus."""
    scored_df = score_toxicity(
        _pack_passthrough_columns(docs), toxicity_model(spark, sf_dir)
    )
    return _restore_input_columns(docs, scored_df.where(F.col("predicted") == 0))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of 35 or more words. Documents are kept even if left empty."""
    return _restore_input_columns(
        docs, remove_repeated_passages(_pack_passthrough_columns(docs)), edited=True
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, truncate and repeat documents so that each source meets its target word count."""
    mixture = mix_sources(_pack_passthrough_columns(docs, "source"), TRAINING_MIX)
    return _restore_input_columns(docs, mixture.documents(), edited=True)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, decoding them as a round-trip check."""
    return encode_documents(docs).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
