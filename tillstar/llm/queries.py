"""Queries that run each operator with its production settings on a directory of corpus tables.

The directory contains the `documents`, `labels`, `benchmark` and `pages` Parquet tables. Any files
a job writes go to the session's checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    char_length,
    col,
    crc32,
    lit,
    lower,
    size,
    sort_array,
    substr,
    when,
)

from tillstar.llm import urls
from tillstar.llm.corpus import ascii_lower, in_fold
from tillstar.llm.decontamination import Decontaminator
from tillstar.llm.exact import ExactDeduplicator
from tillstar.llm.extraction import MainTextExtractor
from tillstar.llm.jaccard import JaccardJoin
from tillstar.llm.language_model import score_documents
from tillstar.llm.license_texts import FAMILY_NAMES
from tillstar.llm.licenses import scan_licenses
from tillstar.llm.packing import split_into_pieces, pack
from tillstar.llm.shards import TokenShards
from tillstar.llm.tokens import Encoder, get_vocabulary_path
from tillstar.llm.toxicity import ToxicityModel, train_toxicity_model
from tillstar.scratch import Workspace

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024

# Folds held out from training so that the two models can be evaluated on them.
TOXICITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1

SITE_POLICY = {
    "com/": urls.ALLOW,
    "example.com/en/": urls.BLOCK,
    "www.example.com/en/": urls.ALLOW,
    "net/es/": urls.BLOCK,
    "net/fr/": urls.BLOCK,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def production_encoder() -> Encoder:
    return Encoder(get_vocabulary_path(VOCABULARY), END_ID)


def production_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        ~in_fold(TOXICITY_TEST_FOLD)
    )
    return train_toxicity_model(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a model trained without the `held_out` labels."""
    model = production_toxicity_model(spark, data_dir)
    scores_df = model.score(read_table(spark, data_dir, "documents"))
    is_held_out = in_fold(TOXICITY_TEST_FOLD).alias("held_out")
    return scores_df.select("doc_id", is_held_out, "score", "predicted")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Documents are linked if their three-word shingles have a Jaccard similarity of at least 0.9.
    """
    jaccard_join = JaccardJoin(shingle_words=3, threshold=0.9)
    return jaccard_join.components(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing and unigram models."""
    return score_documents(
        read_table(spark, data_dir, "documents"), in_fold(LANGUAGE_TEST_FOLD)
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate license family mentions in each document and list all matching template labels.

    The `base` columns cover family names only. `score` is the fraction of words in any match.
    """
    family_labels = [label for label, _ in FAMILY_NAMES]
    family_matches = F.filter(
        "matches", lambda match: match["label"].isin(family_labels)
    )
    label_cols = {
        name: array_join(sort_array(array_distinct(matches["label"])), ",")
        for name, matches in (
            ("base_labels", family_matches),
            ("labels", col("matches")),
        )
    }
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["start"]).alias("first_word"),
        array_max(family_matches["start"]).alias("last_word"),
        *(column.alias(name) for name, column in label_cols.items()),
        col("coverage").alias("score"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and pick each group's largest id to keep."""
    deduplicator = ExactDeduplicator(normalize=ascii_lower, keep_largest=True)
    groups_df = deduplicator.groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("text_sha256", lower(F.hex("sha256"))).drop("sha256")


def token_shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, read them back and return each document's offset, length and checksum."""
    shards = TokenShards(spark, str(Workspace(spark).folder))
    shards.write(read_table(spark, data_dir, "documents"), production_encoder())
    return shards.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching site `rule`, falling back to the spam patterns."""
    site_rules = [urls.site_rule(action, site) for site, action in SITE_POLICY.items()]
    rules_df = urls.create_rule_table(spark, site_rules + urls.spam_rules())
    classified_df = urls.classify_urls(read_table(spark, data_dir, "pages"), rules_df)
    site = when(col("pattern").startswith("||"), substr("pattern", lit(3)))
    return classified_df.select(
        "page_id", "host", "path", site.alias("rule"), "verdict", "pattern"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of any benchmark item's five-word shingles."""
    decontaminator = Decontaminator(read_table(spark, data_dir, "benchmark"))
    return decontaminator.report(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's placement and checksum."""
    docs_df = read_table(spark, data_dir, "documents")
    pieces_df = split_into_pieces(docs_df, production_encoder(), SEQUENCE_TOKENS)
    return pack(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and markup."""
    texts_df = MainTextExtractor.train().extract(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", char_length("text").cast("long"))
