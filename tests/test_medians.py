"""Medians of the payment mart, worked out by hand."""

from farebox.operators.marts import amount_counts, payment_medians


def test_lower_medians_of_even_odd_tied_and_missing_amounts(spark):
    amounts = {
        "even": [(4.0, 1.0), (1.0, 3.0), (3.0, 2.0), (2.0, 4.0)],
        "odd": [(9.5, None), (1.25, 0.5), (7.0, 0.1)],
        "tied": [(5.0, 0.0)] * 5 + [(6.0, 0.0)] * 4,
        "missing": [(None, None), (None, 2.0)],
    }
    rows = [(method, "Weekday", fare, tip) for method, pairs in amounts.items() for fare, tip in pairs]
    staged = spark.createDataFrame(
        rows, "payment_method string, day_type string, total_amount double, tip_amount double"
    )
    found = {row.payment_method: (row.median_fare, row.median_tip) for row in payment_medians(amount_counts(staged)).collect()}
    assert found == {"even": (2.0, 2.0), "odd": (7.0, 0.1), "tied": (5.0, 0.0), "missing": (None, 2.0)}
