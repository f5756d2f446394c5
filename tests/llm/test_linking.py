"""Grouping of similar items by shared keys."""

from pyspark.sql import functions as F

from legwise.llm import linking
from legwise.llm.tables import stored


def test_members_of_many_keys_do_not_pass_through_the_driver(monkeypatch, spark):
    plans = {}

    def noted(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, label)

    monkeypatch.setattr(linking, "stored", noted)
    monkeypatch.setattr(linking, "KEYS_SENT", 10, raising=False)
    # Each row stands for 50 members, so this table says little about their size.
    items = stored(spark.range(40), "items")
    members = items.select(F.explode(F.sequence(F.lit(0), F.lit(49))).alias("k"), "id").select((F.col("id") % 4 * 100 + F.col("k")).alias("key"), "id")
    inside = linking.shared_members(members)
    assert "Broadcast" not in plans["shared-members"]
    assert inside.count() == 40 * 50
    assert inside.where(F.col("hub") != F.col("id") % 4).count() == 0
