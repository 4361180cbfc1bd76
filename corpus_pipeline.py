"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input schema. Rules, counts and
models are derived from each stage's own input. The first stage filters out null and empty texts; see the individual
operators for how other edge cases are handled.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import column
from touchline.llm.line_templates import drop_recurring_lines
from touchline.llm.packing import pack_documents, build_training_sequences
from touchline.llm.quality import apply_quality_rules, learn_quality_rules
from touchline.llm.queries import WORD_TOKENIZER, read_table
from touchline.llm.secret_labels import load_dictionary_words, train_baseline_model
from touchline.llm.secret_scan import redact_secrets
from touchline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from touchline.llm.vocabulary import resolve_tokenizer_path
from touchline.runtime import materialize_to_parquet
from touchline.sources.warehouse import Table, Warehouse

SHINGLE, RADIUS = 3, 2


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or by the rules learned from the ``labels`` table."""
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return (
        apply_quality_rules(_wrap_original_row(docs), rules)
        .filter("kept")
        .select("original.*")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines. Lines that recur only within one near-duplicate group are kept in its first document."""
    find_groups = partial(near_duplicate_groups, shingle=SHINGLE, radius=RADIUS)
    return _restore_with_updated_text(
        drop_recurring_lines(
            _wrap_original_row(docs).select("*", "original.doc_id"),
            families=find_groups,
        )
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle=SHINGLE, radius=RADIUS)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping the documents that contain them."""
    model = train_baseline_model(
        docs, load_dictionary_words(resolve_tokenizer_path(WORD_TOKENIZER))
    )
    return _restore_with_updated_text(
        redact_secrets(_wrap_original_row(docs), model, path="original.source")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk with its token IDs and position in a 2,048-token sequence."""
    return pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", keep_one_per_group),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def publish(warehouse: Warehouse, sf_dir: str) -> dict[str, DataFrame]:
    """Write each stage's output and the assembled ``sequences`` as tables in the warehouse's ``corpus`` layer.

    Tables become visible only when fully written and existing tables are skipped, so an interrupted job resumes at
    the first incomplete stage. A different input corpus therefore requires a separate warehouse.
    """
    spark, results = warehouse.spark, {}
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in [*STAGES, ("sequences", _assemble_sequences)]:
        table = Table("corpus", name, description=stage.__doc__)
        if not warehouse.exists(table):
            warehouse.replace(table, stage(spark, docs, sf_dir))
        warehouse.attach(table)
        docs = results[name] = warehouse.read(table)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Clean a corpus, pack it into training sequences, and print the output row count of each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="folder for the results; name it again to resume",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    for name, df in publish(Warehouse(spark, args.warehouse), args.data).items():
        print(f"{name}: {df.count():,} rows")


def _assemble_sequences(
    spark: SparkSession, pieces: DataFrame, sf_dir: str
) -> DataFrame:
    """Concatenate the chunks of each sequence into one row of token IDs."""
    return build_training_sequences(pieces)


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in an ``original`` struct so operators cannot overwrite its columns."""
    return docs.select("text", F.struct(*map(column, docs.columns)).alias("original"))


def _restore_with_updated_text(updated_df: DataFrame) -> DataFrame:
    """Restore the original columns with the updated text, recomputing ``n_chars`` if present."""
    overrides = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    names = updated_df.schema["original"].dataType.names
    return updated_df.select(
        *(overrides.get(name, F.col("original")[name]).alias(name) for name in names)
    )


if __name__ == "__main__":
    main()
