"""Tests for the nightly pipeline: incremental loads, failures, restarts and retries."""

from datetime import timedelta
from unittest.mock import Mock

import pytest

from strata.bronze.rows import read_entity
from strata.errors import SchemaMismatchError
from strata.gold.sql import REVENUE_BY_REGION_CATEGORY_MONTH
from strata.lake.accounts import reconcile_row_counts
from strata.lake.chain import Lake
from strata.lake.runs import (
    RetryPolicy,
    RunInProgressError,
    StageFailedError,
    exclusive_run,
    release_lock,
)
from strata.model import ENTITIES, PRODUCTS, SALES
from strata.plans.size import fits_broadcast
from strata.quality.rules import QualityGateError
from strata.storage.files import Location
from strata.storage.history import read_version
from tests.builders import SALES_HEADER, write_landing_file, load_timestamp
from tests.compare import (
    assert_matches_sql,
    assert_dataframes_equal,
    read_by_path,
    list_data_folders,
    rows,
    values,
)


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    sales = [
        '1,1,1,2,"10,00",2026-06-15 12:00:00,app',
        "2,2,1,1,5,2026-07-15 12:00:00,app",
        "x",
    ]
    write_landing_file(folder, "vendas/dt=2026-07-31/a.csv", SALES_HEADER, *sales)
    write_landing_file(
        folder, "clientes/dt=2026-07-31/a.csv", "id_cliente,nome,regiao", "1,Ana,Sul"
    )
    write_landing_file(
        folder,
        "produtos/dt=2026-07-31/a.csv",
        "id_produto,categoria,marca",
        "1,Casa,Lar",
    )
    return folder


@pytest.fixture
def lake(spark, tmp_path, prefix):
    return Lake(spark, f"{tmp_path}/lake", prefix)


def collect_revenue(lake):
    gold_df = lake.spark.table(f"{lake.name}_gold.vendas_regiao_mes")
    return rows(gold_df.select("mes", "cliente_regiao", "receita"))


def get_table_versions(lake):
    return [table.number for table in (lake.bronze(), lake.silver(), lake.gold())]


def test_incremental_runs_match_full_rebuild(lake, landing):
    lake.run(str(landing), load_timestamp(1))
    assert collect_revenue(lake) == [(6, "Sul", 20.0), (7, "NAO_INFORMADO", 5.0)]

    write_landing_file(
        landing,
        "vendas/dt=2026-08-01/a.csv",
        SALES_HEADER,
        "1,1,1,3,10,2026-05-15 12:00:00,app",
    )
    write_landing_file(
        landing, "clientes/dt=2026-08-01/a.csv", "Regiao,ID Cliente", "Norte,2"
    )
    lake.run(str(landing), load_timestamp(2))
    lake.run(str(landing), load_timestamp(2))
    assert collect_revenue(lake) == [(5, "Sul", 30.0), (7, "Norte", 5.0)]
    assert get_table_versions(lake) == [1, 1, 1]
    assert fits_broadcast(read_entity(lake.spark, lake.database("bronze"), PRODUCTS))

    lake.run(str(landing), load_timestamp(3), rebuild=True)
    for table in lake.silver(), lake.gold():
        assert_dataframes_equal(read_by_path(table), read_version(table, 1))


def test_invalid_rows_stay_quarantined_until_corrected(lake, landing):
    write_landing_file(
        landing,
        "vendas/dt=2026-07-31/b.csv",
        SALES_HEADER,
        "3,,1,1,-7,2026-06-15 12:00:00,app",
    )
    lake.run(str(landing), load_timestamp(1))
    assert values(lake.quarantine().read(), "reasons") == [
        "total_not_positive,customer_missing"
    ]
    keyless_df = lake.keyless(SALES).read().select("id_venda", "arquivo_origem")
    assert rows(keyless_df) == [("x", "vendas/dt=2026-07-31/a.csv")]

    write_landing_file(
        landing,
        "vendas/dt=2026-08-01/b.csv",
        SALES_HEADER,
        "3,1,1,1,7,2026-06-15 12:00:00,app",
    )
    lake.run(str(landing), load_timestamp(2))
    reconciliation_df = reconcile_row_counts(
        lake, held_before=read_version(lake.quarantine(), 0)
    )
    assert rows(reconciliation_df)[-1] == ("vendas", 5, 1, 0, 3, 1, 0, 1)
    assert list_data_folders(lake.quarantine()) == []


def test_historical_data_is_read_in_place(spark, tmp_path, prefix, awkward_data):
    for entity in ENTITIES:
        (tmp_path / entity.name).mkdir()
    lake = Lake(spark, f"{tmp_path}/lake", prefix, history=awkward_data)
    lake.run(str(tmp_path), load_timestamp(9))
    assert_matches_sql(
        lake.gold().read(), REVENUE_BY_REGION_CATEGORY_MONTH, awkward_data
    )


def test_restart_after_failure_does_not_reload_files(lake, landing, tmp_path):
    write_landing_file(
        tmp_path, "lake/silver", "A file where the Silver folder belongs."
    )
    with pytest.raises(StageFailedError, match="stage silver failed") as exc_info:
        lake.run(str(landing), load_timestamp(1))
    assert [*exc_info.value.statuses.values()] == [
        "succeeded",
        "failed",
        *["not_started"] * 3,
    ]
    assert not lake.gold().exists

    (tmp_path / "lake/silver").unlink()
    assert set(lake.run(str(landing), load_timestamp(1)).values()) == {"succeeded"}
    assert lake.bronze().read().count() == 3
    assert get_table_versions(lake) == [0, 0, 0]


def test_quality_gate_blocks_gold_until_invalid_rows_are_corrected(lake, landing):
    write_landing_file(
        landing,
        "vendas/dt=2026-07-31/b.csv",
        SALES_HEADER,
        "3,1,1,1,-7,2026-06-15 12:00:00,app",
    )
    for day in (1, 2):
        with pytest.raises(StageFailedError, match="price_positive") as exc_info:
            lake.run(str(landing), load_timestamp(day), on_fail="block")
        assert isinstance(exc_info.value.__cause__, QualityGateError)
        assert not lake.gold().exists

    write_landing_file(
        landing,
        "vendas/dt=2026-08-02/b.csv",
        SALES_HEADER,
        "3,1,1,1,7,2026-06-15 12:00:00,app",
    )
    lake.run(str(landing), load_timestamp(3), on_fail="block")
    assert collect_revenue(lake)[0] == (6, "Sul", 27.0)


def test_lock_prevents_concurrent_runs(spark, lake, landing):
    with exclusive_run(Location(spark, f"{lake.root}/_runs"), timedelta(hours=1)):
        with pytest.raises(RunInProgressError):
            lake.run(str(landing), load_timestamp(1))
    assert not lake.bronze().exists


def test_stale_lock_can_be_released(spark, tmp_path):
    runs_dir = Location(spark, str(tmp_path))
    with pytest.raises(RunInProgressError, match="outlasted"), exclusive_run(
        runs_dir, timedelta(hours=12)
    ):
        release_lock(runs_dir)
        with exclusive_run(runs_dir, timedelta(hours=1)):
            pass


def test_lock_can_be_acquired_after_lease_expires(spark, tmp_path):
    runs_dir = Location(spark, str(tmp_path))
    with pytest.raises(RunInProgressError, match="outlasted"), exclusive_run(
        runs_dir, timedelta(0)
    ):
        with exclusive_run(runs_dir, timedelta(hours=1)):
            pass


@pytest.mark.parametrize(
    ("error", "attempts"),
    [
        (TimeoutError(), 3),
        (RuntimeError("Job aborted: ExecutorLostFailure"), 3),
        (RuntimeError("ARITHMETIC_OVERFLOW"), 1),
        (SchemaMismatchError("column TimeoutException is missing"), 1),
    ],
)
def test_only_transient_failures_are_retried(error, attempts):
    action = Mock(side_effect=error)
    with pytest.raises(type(error)):
        RetryPolicy(times=2, first_pause_seconds=0).call(action)
    assert action.call_count == attempts


def test_retries_stop_after_first_success():
    action = Mock(side_effect=[ConnectionError(), None])
    RetryPolicy(times=5, first_pause_seconds=0).call(action)
    assert action.call_count == 2
