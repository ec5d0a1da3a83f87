"""Group easily confused notes into connected components linked by shared words or meanings.

To avoid a pairwise self-join, each shared text is represented by its anchor, the lowest id among
the notes that contain it. Only a note with two shared texts creates an edge, between their anchors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.functions.text import as_term, clean_text, split_fields
from recallhouse.operators.components import NODE_KEY, connected_components
from recallhouse.operators.skew import HotGroupFinder, salted_join
from recallhouse.schemas import NOTE_KEY
from recallhouse.storage.scratch import materialize

TEXT_KEY = ["collection_id", "text"]
COMPONENT_KEY = ["collection_id", "component"]


def _extract_word_and_meaning(notes: DataFrame) -> DataFrame:
    """Extract distinct normalized texts longer than one character from each note's first two fields."""
    fields = F.slice(split_fields("flds", 3), 1, 2)
    texts = F.array_distinct(
        F.transform(fields, lambda field: as_term(clean_text(field)))
    )
    exploded = notes.select("collection_id", "id", F.explode(texts)).toDF(
        *NOTE_KEY, "text"
    )
    return exploded.where("length(text) > 1")


def find_linked_groups(notes: DataFrame) -> DataFrame:
    """Return each source note with its group id (the group's lowest note id) and group size."""
    texts = materialize(_extract_word_and_meaning(notes))
    hot_group_finder = HotGroupFinder(texts)

    def join_with_salting(
        df: DataFrame, lookup: DataFrame, join_keys: list[str], how: str = "inner"
    ) -> DataFrame:
        return salted_join(
            df, lookup, join_keys, hot_group_finder.groups(df, join_keys), how
        )

    anchors = texts.groupBy(TEXT_KEY).agg(
        *named_exprs(anchor="min(note_id)", notes="count(*)")
    )
    note_anchors = materialize(
        join_with_salting(texts, anchors.where("notes > 1"), TEXT_KEY)
        .groupBy(NOTE_KEY)
        .agg(*named_exprs(a="min(anchor)", b="max(anchor)"))
    )
    components = connected_components(
        note_anchors.where("a != b").drop("note_id").distinct()
    )
    note_components = materialize(
        join_with_salting(
            note_anchors.withColumnRenamed("a", "node"), components, NODE_KEY, "left"
        ).selectExpr(*NOTE_KEY, "nvl(component, node) AS component")
    )
    component_stats = note_components.groupBy(COMPONENT_KEY).agg(
        *named_exprs(smallest="min(note_id)", size="count(*)")
    )
    return (
        notes.selectExpr("collection_id", "id AS note_id")
        .join(
            join_with_salting(note_components, component_stats, COMPONENT_KEY),
            NOTE_KEY,
            "left",
        )
        .selectExpr(
            *NOTE_KEY,
            "nvl(smallest, note_id) AS group_id",
            "nvl(size, 1) AS group_size"
        )
    )
