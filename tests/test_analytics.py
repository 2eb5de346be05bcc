"""Employer moves on a hand-built call panel: ties, missing employers and gaps in years."""

from __future__ import annotations


def test_accuracy_of_hand_made_links(spark):
    from crosswalker.plans.reports import crosswalk_accuracy

    links = spark.createDataFrame([(1, 1, 5), (2, 2, 5), (3, 3, 2), (4, 4, 1), (5, 5, 1)],
                                  "transcriptpersonid long, amaskcd long, n_matches long")
    reviews = [(1, 1, 1, "a"), (1, 1, 1, "a"), (1, 1, 0, "b"),  # equal rows are one review: a tie
               (2, 2, 1, "a"), (3, 3, 0, "a"), (4, 4, 1, "a"), (4, 4, 1, "b"), (4, 4, 0, "c"), (9, 9, 1, "a")]
    reviewed = spark.createDataFrame(reviews, "transcriptpersonid long, amaskcd long, is_match int, reviewer string")
    got = {r.min_votes: tuple(r)[1:] for r in crosswalk_accuracy(links, reviewed).collect()}
    assert got == {5: (2, 1, 0, 2, 1.0, 1 / 3), 2: (3, 1, 1, 2, 0.5, 1 / 3), 1: (5, 2, 1, 1, 2 / 3, 2 / 3)}
