"""Tests for the employment jobs and their output files, using hand-computed expected results."""

from collections import Counter
from datetime import date, datetime

import pytest

from mirante.plans.employment import files, quality, sql
from mirante.plans.employment.balances import net_jobs_by_region_month
from mirante.plans.employment.cancellations import cancellation_pairing
from mirante.plans.employment.ledger import (
    LEDGER_COLUMNS,
    SOURCE_HEADINGS,
    employment_ledger,
    employment_state_extract,
    read_movements,
)
from mirante.plans.employment.loads import (
    StoredLedger,
    ledger_incremental_load,
    monthly_balance_merge,
)
from mirante.plans.employment.snapshots import ledger_dated_snapshots
from tests.builders import movements, published, to_row_multiset, write_files
from tests.compare import assert_matches_sql, run_query

SEPARATION = {"tipomovimentacao": 31, "saldomovimentacao": -1}


@pytest.fixture
def three_feeds(tables):
    rows = movements(
        {"sexo": 3, "graudeinstrucao": 9, "idade": "17.5", "horascontratuais": "39,5"},
        SEPARATION,
        {"feed": "FOR", "tipomovimentacao": 97, "subclasse": "111301"},
        {"feed": "EXC", **SEPARATION},
        {"feed": "EXC", "municipio": 520002},
        {
            "feed": "EXC",
            "uf": 29,
            "municipio": 999999,
            "tipomovimentacao": 11,
            "saldomovimentacao": 0,
        },
        {"feed": "MOV_FOR"},
        {"feed": "mov"},
    )
    return tables(job_movements=rows)


@pytest.fixture
def landing_dir(awkward_dir, tmp_path):
    landing_files = run_query(
        awkward_dir, "SELECT file_path, content FROM landing_files"
    ).to_pylist()
    return write_files(
        tmp_path / "landing",
        {file["file_path"]: file["content"] for file in landing_files},
    )


def test_ledger_offsets_cancellations_and_reports_ambiguous_files(
    spark, three_feeds, tmp_path
):
    ledger_df = employment_ledger(spark, three_feeds, str(tmp_path), date(2024, 3, 1))
    assert dict(ledger_df.select("line_no", "saldomovimentacao").collect()) == {
        1: 1,
        2: -1,
        3: 1,
        4: 1,
        5: -1,
        6: None,
    }

    snapshot = published(tmp_path / "employment_ledger" / "run_date=2024-03-01")
    assert list(snapshot[0]) == [*SOURCE_HEADINGS.values(), "Tipo"]
    assert Counter(record["Tipo"] for record in snapshot) == {
        "MOV": 2,
        "FOR": 1,
        "EXC": 3,
    }
    report = published(tmp_path / "rejected" / "employment_ledger")
    assert report == [
        {"file_path": "2024/EMPMOV_FOR.txt", "problem": "names several feeds"}
    ]


def test_net_jobs_account_for_cancellations(spark, three_feeds):
    actual = to_row_multiset(net_jobs_by_region_month(spark, three_feeds))
    assert actual == Counter(
        [
            ("Centro", 202401, 2, 0, 2),
            ("Lagos", 202401, -1, 0, -1),
            (None, 202401, 0, 0, 0),
        ]
    )


def test_state_extract_is_partitioned_by_month_including_null(spark, tables, tmp_path):
    rows = movements({"uf": 29}, {"uf": 29, "competenciamov": 202413}, {}, {"uf": None})
    extract_df = employment_state_extract(
        spark, tables(job_movements=rows), str(tmp_path), state=29
    )
    assert to_row_multiset(extract_df, "line_no", "data") == Counter(
        [(1, date(2024, 1, 1)), (2, None)]
    )
    assert len(list(tmp_path.glob("employment_state_extract/state_29/data=*"))) == 2


def test_directory_load_matches_sql_over_file_contents(
    spark, awkward_dir, landing_dir, tmp_path
):
    ledger_df = files.employment_ledger_from_files(spark, landing_dir, str(tmp_path))
    assert_matches_sql(ledger_df, sql.EMPLOYMENT_LEDGER_FROM_FILES, awkward_dir)
    assert_matches_sql(
        files.movement_folder_check(spark, landing_dir),
        sql.MOVEMENT_FILE_CHECK,
        awkward_dir,
    )

    expected = run_query(
        awkward_dir,
        f"SELECT * FROM ({sql.MOVEMENT_FILE_CHECK}) WHERE status NOT IN ('ok', 'ignored')",
    )
    rejected = published(tmp_path / "rejected" / "employment_ledger")
    assert sorted(record["file_path"] for record in rejected) == sorted(
        expected["file_path"].to_pylist()
    )


def test_file_loads_support_state_filter(spark, awkward_dir, landing_dir):
    ledger_df = files.employment_ledger_from_files(spark, landing_dir, state=52)
    assert_matches_sql(
        ledger_df,
        f"FROM ({sql.EMPLOYMENT_LEDGER_FROM_FILES}) WHERE uf = 52",
        awkward_dir,
    )
    scan_node = ledger_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    unfiltered_count = run_query(awkward_dir, sql.EMPLOYMENT_LEDGER_FROM_FILES).num_rows
    assert (
        0
        < scan_node.longMetric("numOutputRows").value()
        == ledger_df.count()
        < unfiltered_count
    )
    assert_matches_sql(
        files.delivery_balance_preview(spark, landing_dir),
        sql.DELIVERY_BALANCE_PREVIEW,
        awkward_dir,
    )


@pytest.mark.parametrize("feed, scans", [("EXC", 1), ("MOV_FOR", 2)])
def test_only_misnamed_files_trigger_second_scan(
    spark, tables, tmp_path, monkeypatch, feed, scans
):
    input_dir = tables(job_movements=movements({}, {"feed": feed}))
    rows_read = spark.sparkContext.accumulator(0)
    df = read_movements(spark, input_dir)
    instrumented_df = df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        df.schema,
    )
    monkeypatch.setattr(
        "mirante.plans.employment.ledger.read_movements", lambda *_: instrumented_df
    )
    employment_ledger(spark, input_dir, str(tmp_path))
    assert rows_read.value == 2 * scans
    assert len(published(tmp_path / "rejected" / "employment_ledger")) == scans - 1


def test_enrichment_from_files_matches_sql(spark, awkward_dir, landing_dir):
    enriched_df = files.employment_enriched_from_files(spark, awkward_dir, landing_dir)
    assert_matches_sql(enriched_df, sql.EMPLOYMENT_ENRICHED_FROM_FILES, awkward_dir)


def test_snapshot_includes_rows_received_by_end_of_day(spark, tables, tmp_path):
    times = [
        datetime(2024, 3, 1, 23, 59, 59),
        datetime(2024, 3, 2),
        datetime(2024, 3, 2),
    ]
    input_dir = tables(
        job_movements=movements(
            *({"received_at": ts, "uf": uf} for ts, uf in zip(times, (29, 29, 52)))
        )
    )
    destinations = [f"{tmp_path}/a", f"{tmp_path}/b/"]
    for day, state in [(1, None), (2, None), (2, 52)]:
        snapshots_df = ledger_dated_snapshots(
            spark, input_dir, destinations, date(2024, 3, day), state
        )
    assert to_row_multiset(snapshots_df) == Counter(
        (name, date(2024, 3, day), "MOV", 1, 1) for name in "ab" for day in (1, 2)
    )


def test_uncommitted_load_is_not_visible_and_can_be_retried(
    spark, awkward_dir, tmp_path
):
    source_df = read_movements(spark, awkward_dir)
    ledger = StoredLedger(spark, f"{tmp_path}/stored_ledger")
    ledger.load(1, source_df.where("year(received_at) = 2023"))
    initial_count = ledger.read().count()
    ledger.store_rows(2, source_df)
    assert ledger.read().count() == initial_count > 0

    for load_id in (2, 2, 3):
        totals_df = ledger_incremental_load(spark, awkward_dir, str(tmp_path), load_id)
    assert set(to_row_multiset(totals_df, "load")) == {(1,), (2,)}
    assert_matches_sql(
        ledger.read().select(*LEDGER_COLUMNS), sql.EMPLOYMENT_LEDGER, awkward_dir
    )


def test_merge_of_late_arriving_data_is_idempotent(spark, tables, tmp_path):
    initial_dir = tables(
        job_movements=movements({}, {"municipio": None}, {"competenciamov": 202312})
    )
    late_dir = tables(
        job_movements=movements({"feed": "EXC"}, {"feed": "FOR", "municipio": None})
    )
    for batch_id, input_dir in [(1, initial_dir), (2, late_dir), (2, late_dir)]:
        balances_df = monthly_balance_merge(spark, input_dir, str(tmp_path), batch_id)
    expected = [
        (520001, 202401, 0, 2, 1, 1, 2),
        (None, 202401, 2, 2, 1, 1, 2),
        (520001, 202312, 1, 1, 0, 1, 1),
    ]
    assert to_row_multiset(balances_df) == Counter(expected)


def test_cancellations_match_identical_records_in_arrival_order(
    spark, tables, tmp_path
):
    rows = movements(
        {"received_at": datetime(2024, 5, 1)},
        {},
        {"feed": "EXC"},
        {"sexo": 1},
        {"feed": "EXC", "racacor": 1},
    )
    pairs_df = cancellation_pairing(spark, tables(job_movements=rows), str(tmp_path))
    assert to_row_multiset(pairs_df, "line_no", "original_line") == Counter(
        [(3, 2), (5, None)]
    )
    assert to_row_multiset(
        spark.read.parquet(f"{tmp_path}/movements_in_force"), "line_no"
    ) == Counter([(1,), (4,)])


def test_clean_and_quarantined_rows_reconcile_with_ledger(spark, awkward_dir, tmp_path):
    violations_df = quality.movement_quarantine(spark, awkward_dir, str(tmp_path))
    clean_keys, quarantined_keys = (
        to_row_multiset(
            spark.read.parquet(f"{tmp_path}/{status}_movements"),
            "source_file",
            "line_no",
        )
        for status in ("clean", "quarantined")
    )
    ledger_keys = run_query(
        awkward_dir, f"SELECT source_file, line_no FROM ({sql.EMPLOYMENT_LEDGER})"
    ).to_pylist()
    assert clean_keys + quarantined_keys == Counter(
        tuple(row.values()) for row in ledger_keys
    )
    assert set(quarantined_keys) == set(
        to_row_multiset(violations_df, "source_file", "line_no")
    )


def test_same_value_in_different_column_is_not_a_duplicate(spark, tables):
    rows = movements(
        {"feed": "MOV1", "sexo": 1},
        {"feed": "MOV2", "racacor": 1},
        {"feed": "MOV3", "racacor": 1},
    )
    duplicates_df = quality.duplicate_deliveries(spark, tables(job_movements=rows))
    assert to_row_multiset(duplicates_df) == Counter(
        [("2024/EMPMOV3.txt", "2024/EMPMOV2.txt", 1)]
    )
