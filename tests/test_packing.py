import re
from itertools import product

from recallhouse.plans.conform import conform_reviews
from recallhouse.plans.inputs import read_study_data
from recallhouse.plans.packing import pack_reviews, unpack_reviews
from recallhouse.plans.report import staging
from tests.comparing import assert_same_table
from tests.samples import T, create_df, review


def test_packing_round_trips_boundary_and_out_of_range_values(spark):
    codes = [None, -1, 0, 7, 8, 2**15 - 1]
    intervals = [
        None,
        -(2**31),
        -86_400,
        -(2**15),
        1 - 2**15,
        0,
        1,
        2**15 - 1,
        2**15,
        2**31 - 1,
    ]
    times = [None, -1, 0, 1, 2**17 - 1, 2**17, 2**31 - 1]
    answers = enumerate(product(codes, intervals, times, codes))
    revlog = [
        review(T + n, 1, ease, ivl, 0, time, type)
        for n, (ease, ivl, time, type) in answers
    ]
    reviews_df = conform_reviews(create_df(spark, "revlog", revlog)).withColumnRenamed(
        "id", "review_id"
    )
    unpacked_df = unpack_reviews(
        pack_reviews(reviews_df, ["collection_id", "card_id", "lastivl"])
    )
    assert_same_table(
        unpacked_df.select(reviews_df.columns).toArrow(), reviews_df.toArrow()
    )


def test_reviews_are_packed_before_card_join_shuffle(
    spark, odd_folder, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    staging(read_study_data(spark, odd_folder)).explain("formatted")
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert "collection_id, card_id, _odd_answer, _answer, review_id" in shuffle_inputs
    assert not any("review_date" in columns for columns in shuffle_inputs)
