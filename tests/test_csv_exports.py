"""CSV deliveries in several files: rows keep their order, columns are found by each file's own header."""

from __future__ import annotations

import gzip

import pytest

from churnwise.plans.delivery import MalformedWeeks, run_csv_delivery
from churnwise.plans.publish import latest_run, read_output
from churnwise.sources.csv_exports import CsvExports, differing_rows, read_csv_export

# Made up for the test: two subscribers, a reason with a line break, and the text that stands for null.
CHURNERS = ("user_g_a_week__action_detail,user_g_a_week__action,user_g_a__first_subscription_datetime,user_g_a__audience_segment,"
            "user_g_a_week__subscription_status,user_g_a_week__date_week,user_g_a__user_id\n"
            ',,2023-01-05,Core,Active,2024-01-01,1\nActive Churn,Churn,,Student,,2024-01-08,1\n,,N/A,Premium,Active,{week},{user}\n')
METRICS = "user_g_a__user_id,user_g_a_week__date_week,user_g_a_week__engaged_time_per_user\n1,2024-01-01,2.5\n2,2024-01-01,none\n"
FUNNEL = 'cancel_reason,step_number,date_week,user_id\n"Too\n""dear""",3,2024-01-01,1\n'


def deliver(folder, week="2024-01-01", user="2"):
    for name, text in {"churners": CHURNERS.format(week=week, user=user), "metrics": METRICS, "cancel_funnel": FUNNEL}.items():
        (folder / f"{name}.csv").write_text(text)
    (folder / "promo_codes").mkdir(exist_ok=True)
    (folder / "promo_codes" / "part 2.csv").write_text("promo_code,user_id\nJAN24,1\n" + "SPRING,2\n" * 500)
    (folder / "promo_codes" / "part 1.csv").write_text("user_id,promo_code\n1,WB1\n")
    return str(folder)


def test_files_count_in_the_order_of_their_names(spark, tmp_path):
    # The later file is the larger one, which Spark reads first.
    (tmp_path / "part-1.csv").write_text("user_id,promo_code\n1,first\n1,second\n")
    (tmp_path / "part-2.csv").write_text("promo_code,user_id\n" + "".join(f"code {n},1\n" for n in range(3000)))
    with gzip.open(tmp_path / "part-3.csv.gz", "wt") as file:
        file.write('user_id,"promo_code"\n1,last\n')
    rows = read_csv_export(spark, str(tmp_path), "promo_codes").orderBy("row_seq").collect()
    assert [r["promo_code"] for r in rows] == ["first", "second", *[f"code {n}" for n in range(3000)], "last"]
    assert len({r["row_seq"] for r in rows}) == len(rows)


def test_a_delivery_is_published(spark, tmp_path):
    (tmp_path / "in").mkdir()
    users = run_csv_delivery(spark, deliver(tmp_path / "in"), str(tmp_path / "out")).orderBy("user_id").collect()
    assert [(r["user_id"], r["is_churned"], r["churn_type"], r["promo_code"], r["cancel_reason"]) for r in users] == [
        (1, True, "Active Churn", "WB1", 'Too\n"dear"'), (2, False, None, "SPRING", None)]
    bad = {(r["table_name"], r["column_name"]): r["n_values"] for r in read_output(spark, str(tmp_path / "out"), "unparsable_values").collect()}
    assert bad["metrics", "user_g_a_week__engaged_time_per_user"] == "1" and bad["churners", "user_g_a__user_id"] == "0"
    assert read_output(spark, str(tmp_path / "out"), "weekly_observed_values").count() == 2


def test_a_malformed_week_publishes_nothing(spark, tmp_path):
    (tmp_path / "in").mkdir()
    with pytest.raises(MalformedWeeks, match="churners: 1 "):
        run_csv_delivery(spark, deliver(tmp_path / "in", week="week 3"), str(tmp_path / "out"))
    assert latest_run(spark, str(tmp_path / "out")) is None


def test_an_export_that_was_not_delivered(spark, tmp_path):
    (tmp_path / "churners").mkdir()
    with pytest.raises(Exception, match="churners"):
        CsvExports(spark, str(tmp_path)).subscriptions.count()


def test_differing_rows_count_repeats_and_misplaced_nulls(spark):
    def table(*rows):
        return spark.createDataFrame(list(rows), "a string, b string, x double")

    want = table(("p", None, 0.0), ("q", "r", 1.5), ("q", "r", 1.5), (None, None, None))
    assert differing_rows(table((None, None, None), ("q", "r", 1.5), ("p", None, -0.0), ("q", "r", 1.5)), want) == (4, 0)
    assert differing_rows(table(("q", "r", 1.5), (None, "p", 0.0), (None, None, None)), want) == (3, 2)
    assert differing_rows(want.limit(0), want) == (0, 4)


def test_equal_tables_are_compared_without_a_shuffle_of_their_rows(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "exceptAll", lambda *_: pytest.fail("rows were compared one by one"))
    rows = spark.range(1000).selectExpr("id", "cast(id as string) as name")
    assert differing_rows(rows, rows.repartition(3)) == (1000, 0)


def test_rows_are_numbered_without_gathering_them_by_file(spark, tmp_path):
    rows = read_csv_export(spark, f"{deliver(tmp_path)}/promo_codes", "promo_codes")
    assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
