"""Input table definitions for the corpus jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from larder.schemas import LONG, STRING, schema
from larder.sources.files import InputTable

DOCUMENTS = InputTable(
    "documents",
    schema(doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG),
)
LABELS = InputTable("labels", schema(doc_id=LONG, toxic=LONG))
BENCHMARK = InputTable("benchmark", schema(item_id=LONG, text=STRING))
PAGES = InputTable("pages", schema(page_id=LONG, url=STRING, html=STRING))
# Optional blocklist of individual URLs, which do not need to be normalized.
BLOCKED_URLS = InputTable("blocked_urls", schema(url=STRING))


def held_out() -> Column:
    """Return a predicate for the one third of documents held out for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels of the training split, excluding the holdout set."""
    return LABELS.read(spark, data_dir).filter(~held_out())
