"""Read analysis inputs from either a warehouse or an exports folder.

A warehouse's raw tables are read directly. In an exports folder, the full copies are conformed on
the fly, and the notes are labelled only if the analysis needs their words or languages.
"""

from pyspark.sql import DataFrame, SparkSession

from recallhouse.language.gram_detector import load_pretrained_labeller
from recallhouse.plans.conform import conform_cards, conform_notes, conform_reviews
from recallhouse.plans.study_data import StudyData
from recallhouse.plans.warehouse import Warehouse
from recallhouse.schemas import REVIEWS
from recallhouse.sources.exports import Exports


def read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Read all reviews in the raw table's schema."""
    warehouse = Warehouse(spark, folder)
    if warehouse.exists():
        return warehouse.read_raw(REVIEWS)
    return conform_reviews(Exports(spark, folder).read("revlog"))


def read_study_data(spark: SparkSession, folder: str) -> StudyData:
    """Read all reviews, cards and notes in the raw tables' schemas."""
    warehouse = Warehouse(spark, folder)
    exports = Exports(spark, folder)
    if warehouse.exists():
        return warehouse.study_data()

    def label_notes(notes: DataFrame) -> DataFrame:
        return conform_notes(
            exports.spread(notes, "notes"), load_pretrained_labeller(exports)
        )

    reviews = conform_reviews(exports.read("revlog"))
    cards = conform_cards(exports.read("cards"))
    return StudyData(reviews, cards, exports.read("notes"), label_notes)
