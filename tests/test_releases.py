"""Tests for crash recovery at every publishing step. Inputs are synthetic and failures are simulated."""

import shutil
from contextlib import contextmanager
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error, udf

from mirante import folders
from mirante.plans.dashboard import star
from mirante.plans.employment.ledger import SOURCE_HEADINGS
from mirante.sinks.publish import (
    read_write_metadata,
    recover_snapshots,
    write_dated_snapshot,
    sink_delimited,
    write_parquet_tables,
)
from mirante.sinks.releases import (
    ReleaseDraft,
    get_current_release,
    list_published_releases,
)
from mirante.sinks.swaps import recover_pending_swaps, replacing
from tests.builders import (
    CODE_LISTS,
    GUIDES_FILE_NAME,
    answer,
    build_zip,
    movements,
    published,
    to_row_multiset,
    workbook,
    write_files,
)

MONDAY = date(2024, 7, 1)
TUESDAY = date(2024, 7, 2)


class SimulatedCrash(BaseException):
    pass


def stop(*_):
    raise SimulatedCrash


@contextmanager
def stopping_at_rename(number: int):
    """Simulate a crash at rename `number` (zero-based), yielding a list that is non-empty if the crash occurred.

    Every externally visible change is a rename, so renames cover all relevant failure points.
    """
    original_move = folders.move
    call_counter = count()
    crashes = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            folders,
            "move",
            lambda *args: (
                stop() if next(call_counter) >= number else original_move(*args)
            ),
        )
        try:
            yield crashes
        except SimulatedCrash:
            crashes.append(number)


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def read_visible_files(directory: Path) -> dict[Path, bytes]:
    return {
        path.relative_to(directory): path.read_bytes()
        for path in directory.rglob("[!.]*")
        if path.is_file()
    }


def test_directory_swap_is_all_or_nothing_after_crash_recovery(spark, tmp_path):
    outcomes = []
    for crash_point in count():
        root = write_files(
            tmp_path / str(crash_point), {"a/t/part-0": "old", "b/t/part-0": "old"}
        )
        targets = [f"{root}/a/t", f"{root}/b/t", f"{root}/b/fresh"]
        with stopping_at_rename(crash_point) as crashes, replacing(
            spark, *targets
        ) as staging_dirs:
            for staging_dir in staging_dirs:
                (local(staging_dir) / "part-0").write_text("new")
        recover_pending_swaps(spark, *reversed(targets))
        outcomes.append(
            [
                part_file.read_text()
                for target in targets
                for part_file in Path(target).glob("part-0")
            ]
        )
        assert not list(Path(root).glob("*/_pending*"))
        if not crashes:
            break
    assert outcomes == [["old"] * 2] + [["new"] * 3] * 11
    assert [
        part_file.read_text() for part_file in Path(root).glob("*/_replaced/*/t/part-0")
    ] == ["old"] * 2


@pytest.mark.parametrize("by_the_next_run", [False, True])
def test_snapshot_interrupted_between_renames_is_recovered(
    spark, tmp_path, by_the_next_run
):
    rows_computed = spark.sparkContext.accumulator(0)
    destinations = [str(tmp_path / "here"), str(tmp_path / "there")]
    df = spark.range(3).select(
        udf(lambda value: rows_computed.add(1) or value, "bigint")("id").alias("id")
    )
    primary, mirror = (
        Path(destination, f"run_date={MONDAY}") for destination in destinations
    )
    write_dated_snapshot(spark.range(1), destinations, MONDAY)
    with stopping_at_rename(6):
        write_dated_snapshot(df, destinations, MONDAY)
    assert len(published(primary)) == 3 and not mirror.exists()

    if by_the_next_run:
        write_dated_snapshot(spark.range(5), destinations[1:], TUESDAY)
    else:
        assert list(map(local, recover_snapshots(spark, destinations))) == [
            primary,
            mirror,
        ]
    assert (
        read_visible_files(primary) == read_visible_files(mirror)
        and rows_computed.value == 3
    )
    assert recover_snapshots(spark, destinations) == []
    assert spark.read.csv(destinations[0], header=True).count() == 3


def test_rerun_writes_in_one_job_and_records_row_count(spark, tmp_path):
    sink_delimited(spark.range(2), f"{tmp_path}/t")
    spark.sparkContext.setJobGroup(job_group := str(tmp_path), "rerun")
    sink_delimited(
        spark.range(7).selectExpr("'a\\nb' AS text"),
        f"{tmp_path}/t",
        {"text": "Texto"},
        bom=True,
    )
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)) == 1
    assert read_write_metadata(spark, f"{tmp_path}/t") == (7, {"text": "Texto"})


def test_multi_table_write_replaces_nothing_if_one_table_fails(spark, tmp_path):
    paths = [f"{tmp_path}/a", f"{tmp_path}/b"]
    write_parquet_tables(spark, dict.fromkeys(paths, spark.range(1)))
    failing_df = spark.range(1).select(
        raise_error("stopped for the test").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="stopped for the test"):
        write_parquet_tables(spark, dict(zip(paths, [spark.range(5), failing_df])))
    assert spark.read.parquet(*paths).count() == 2
    assert not list(tmp_path.glob("_draft*"))


def publish(
    spark, destinations, run_date, version: str, written_tables: list | None = None
) -> None:
    def write_table(root, table):
        metadata_json = '{"records": 1, "headings": {}}'
        write_files(
            local(root) / table,
            {"part-0.csv": f"version\n{version}", "_RECEIPT": metadata_json},
        )
        (written_tables if written_tables is not None else []).append(table)

    draft = ReleaseDraft(spark, destinations, run_date, version)
    for table in "ab":
        draft.add(table, lambda root: write_table(root, table))
    draft.publish("ab")


def shown(spark, destination: str, *as_of: date) -> set[str]:
    release = get_current_release(spark, destination, *as_of)
    assert release.records == {"a": 1, "b": 1}
    return {published(local(release.path(table)))[0]["version"] for table in "ab"}


def test_release_stays_consistent_and_publish_resumes_after_any_crash(spark, tmp_path):
    versions_after_crash, write_sequences = [], []
    for crash_point in count():
        destinations, written_tables = [
            f"{tmp_path}/{crash_point}/{name}" for name in ("own", "mirror")
        ], []
        publish(spark, destinations, MONDAY, "old")
        with stopping_at_rename(crash_point) as crashes:
            publish(spark, destinations, TUESDAY, "new", written_tables)
        if not crashes:
            break
        versions_after_crash.append(
            [shown(spark, destination) for destination in destinations]
        )
        publish(spark, destinations, TUESDAY, "new", written_tables)
        write_sequences.append("".join(written_tables))
        assert [shown(spark, destination) for destination in destinations] == [
            {"new"}
        ] * 2
        for subdir in ("releases", "manifests"):
            assert read_visible_files(
                Path(destinations[0], subdir)
            ) == read_visible_files(Path(destinations[1], subdir))
    assert versions_after_crash == [[{"old"}, {"old"}]] * 6 + [[{"new"}, {"old"}]]
    assert write_sequences == ["ab", "aab", "abb"] + ["ab"] * 4


def test_changed_inputs_create_revisions_and_new_destination_is_backfilled(
    spark, tmp_path
):
    primary = f"{tmp_path}/own"
    new_mirror = f"{tmp_path}/late"
    publish(spark, [primary], MONDAY, "first")
    with stopping_at_rename(2):
        publish(spark, [primary], TUESDAY, "abandoned")
    publish(spark, [primary], TUESDAY, "second")
    publish(spark, [new_mirror, primary], MONDAY, "corrected")

    for destination in (primary, new_mirror):
        assert (shown(spark, destination), shown(spark, destination, MONDAY)) == (
            {"second"},
            {"corrected"},
        )
        revisions = [
            (release.run_date, release.revision)
            for release in list_published_releases(spark, destination)
        ]
        assert revisions == [(MONDAY, 1), (MONDAY, 2), (TUESDAY, 2)]
    with pytest.raises(FileNotFoundError):
        get_current_release(spark, primary, date(2024, 6, 30))
    with pytest.raises(ValueError, match="lacks a"):
        ReleaseDraft(spark, [primary], TUESDAY).publish(["a"])


def test_rekeyed_dimensions_are_not_published_without_fact_tables(
    spark, tables, tmp_path, monkeypatch
):
    star.dashboard_star_schema(
        spark, tables(job_movements=movements({})), str(tmp_path)
    )
    municipalities = [(1, 1, "Abadia", None), *CODE_LISTS["municipalities"]]
    monkeypatch.setattr(star, "_with_keys", stop)
    with pytest.raises(SimulatedCrash):
        star.dashboard_star_schema(
            spark,
            tables(job_movements=movements({}), municipalities=municipalities),
            str(tmp_path),
        )

    release = get_current_release(spark, f"{tmp_path}/star_schema")
    facts_df, dimension_df = (
        spark.read.parquet(release.path(table)) for table in ("fact_jobs", "dim_town")
    )
    assert to_row_multiset(facts_df.join(dimension_df, "town_key"), "nome_mun") == {
        ("Goiânia",): 1
    }


def deliveries(month: str) -> dict[str, bytes | str]:
    header = ";".join(SOURCE_HEADINGS.values())
    guide_rows = [["Município", "Nome Fantasia"], ["Goiânia", "Fulana"]]
    sheets = {
        "CNAE": [[month], ["5510801", "Hotéis;\ne pousadas", "10,5", "3"]],
        "Município": [[None, month], ["GOIANIA", "4"], ["Soma:", "4"]],
        "Receita": [[None, month], ["ICMS", "1"], [f"TAXA {month}", "2"]],
    }
    indicators_csv = (
        "CODIBGE;Ano;Variável;Valor;Nome_Mun;Categoria\n5200011;2022;Luz;0,5"
    )
    return {
        f"employment/MOV{month}.txt": f"{header}\n{month};52;520001;5510801;1\n{month};52;;;1\n{month};29;;;1",
        f"employment/_late/EXC{month}.txt": f"{header}\n{month};52;;;-1",
        f"employment/FOR{month}.txt": "uf\n52",
        f"registry/{month}.zip": build_zip(
            {GUIDES_FILE_NAME: workbook({"Lista": guide_rows})}
        ),
        f"registry/{month}/BARES.csv": 'Município;Nome Fantasia\nGoiânia;"Bar\ndo Sol"\nFora;Bar da Lua',
        f"revenue/{month}.xlsx": workbook(sheets),
        f"revenue/cut {month}.xlsx": "PK",
        f"wellbeing/{month}.csv": indicators_csv.encode("latin-1"),
        f"survey/t8694_n3_{month}.json": answer({"month": month}),
    }
