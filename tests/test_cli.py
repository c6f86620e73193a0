"""End-to-end CLI tests, from data generation to lake maintenance."""

import shlex

import pytest

from strata.bronze.sql import ORDER_ITEMS
from strata.cli import main
from strata.gold.sql import CUSTOMER_VERSIONS, TOP_CUSTOMERS
from strata.session import create_local_dataframe
from strata.silver.queries import build_and_register_silver
from strata.silver.sql import MASKED_CUSTOMERS, QUARANTINED_SALES
from strata.sources.dataset import SCHEMAS
from strata.storage.table import Table
from tests.builders import make_bronze_df, write_landing_file, load_timestamp, make_sale
from tests.compare import assert_matches_sql, assert_dataframes_equal, rows, values


@pytest.fixture
def strata(spark, tmp_path, prefix):
    """Return a CLI runner that expands ~ to ``tmp_path`` and @ to the database prefix."""

    def run(command, status=0):
        argv = shlex.split(
            command.replace("~", str(tmp_path)).replace("@", f"{prefix}_")
        )
        assert main(argv) == status

    return run


@pytest.fixture
def lake(strata, prefix):
    strata("generate --landing ~/landing --day 2026-07-31 --sales 300 --dirty 0.05")
    strata(
        f"run --root ~ --landing ~/landing --name {prefix} --run-at 2026-08-01T02:00"
    )


def test_missing_required_options_are_reported(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["bronze", "--input-path", "somewhere"])
    assert exc_info.value.code == 2
    assert "required: --output-path, --table" in capsys.readouterr().err


def test_failed_job_exits_with_status_one(strata, caplog):
    strata("gold --silver-db @silver --gold-path ~/gold", status=1)
    strata("report --name unheard_of --dataset ~", status=1)
    assert "the catalog has no table" in caplog.text and "gold_aggregate" in caplog.text


def test_corrections_with_missing_column_are_rejected(spark, strata, tmp_path, caplog):
    make_bronze_df(spark, [make_sale(1)]).drop("canal").write.parquet(
        f"{tmp_path}/fixes"
    )
    strata(
        "correct --bronze-db @bronze --silver-path ~/silver --corrections-path ~/fixes",
        1,
    )
    assert "canal is missing" in caplog.text


def test_standalone_layer_jobs_match_nightly_run(spark, strata, lake, tmp_path):
    for name in ("vendas", "clientes", "produtos"):
        strata(
            f"bronze --input-path ~/landing/{name} --output-path ~/raw/{name} --table {name}"
        )
    strata("silver --attach @raw=~/raw --bronze-db @raw --silver-path ~/clean/vendas")
    strata("discover --folder ~/clean --database @clean")
    strata("gold --silver-db @clean --gold-path ~/summary")
    nightly_df = Table(spark, f"{tmp_path}/gold/vendas_regiao_mes").read()
    assert_dataframes_equal(Table(spark, f"{tmp_path}/summary").read(), nightly_df)
    assert sum(values(nightly_df, "qtd_vendas")) > 250


def test_path_based_updates_propagate_to_catalog_and_gold(
    spark, strata, lake, prefix, tmp_path
):
    silver_arg = "--silver-path ~/silver/vendas"
    make_bronze_df(spark, [make_sale(1001), make_sale(1002)]).write.parquet(
        f"{tmp_path}/corrections"
    )
    requests_df = create_local_dataframe(
        spark, [(1, None, 1002, load_timestamp(2))], SCHEMAS["exclusoes"]
    )
    requests_df.write.parquet(f"{tmp_path}/requests")
    make_bronze_df(spark, [make_sale(1003)]).write.parquet(f"{tmp_path}/inbox")

    def count_gold_sales():
        return sum(
            values(spark.table(f"{prefix}_gold.vendas_regiao_mes"), "qtd_vendas")
        )

    initial_count = count_gold_sales()
    strata(f"catch-up --bronze-db @bronze {silver_arg} --control-path ~/marks")
    strata(
        f"backfill --bronze-db @bronze {silver_arg} --start 2026-08-01 --end 2026-08-01"
    )
    strata(f"correct --bronze-db @bronze {silver_arg} --corrections-path ~/corrections")
    strata(f"delete {silver_arg} --requests-path ~/requests")
    strata(
        f"stream --input-path ~/inbox --bronze-db @bronze {silver_arg} --checkpoint-path ~/state"
    )
    strata(f"refresh-gold {silver_arg} --gold-path ~/gold/vendas_regiao_mes")
    assert values(spark.table(f"{prefix}_silver.vendas"), "id_venda")[-2:] == [
        1001,
        1003,
    ]
    assert count_gold_sales() == initial_count + 2


def test_quality_check_and_maintenance_commands(spark, strata, lake, tmp_path, capsys):
    path_arg = "--path ~/bronze/vendas"
    strata("check --table @silver.vendas", status=1)
    strata("check --table @silver.vendas --on-fail alert")
    strata("sql --query 'SELECT * FROM @silver.vendas' --max-scan-mb 0", status=1)
    strata(f"reset-bookmark {path_arg}")
    io_args = "--input-path ~/landing/vendas --output-path ~/bronze/vendas"
    strata(f"bronze {io_args} --table vendas --only-new --run-at 2026-08-01T03:00")
    strata(f"compact {path_arg}")
    strata(f"health {path_arg} --save-to ~/health")
    strata(f"export {path_arg} --output-path ~/plain --version 0")
    strata(f"expire {path_arg} --today 2027-08-01")
    strata(f"versions {path_arg}")
    strata(f"purgeable {path_arg}")
    health = spark.read.parquet(f"{tmp_path}/health").first()
    assert (health.n_files, health.n_rows) == (1, 602)
    assert Table(spark, f"{tmp_path}/plain").read().count() == 301
    stdout = capsys.readouterr().out
    assert "expired" in stdout and "drop_partitions" in stdout
    assert stdout.count("/_vendas/replaced/") == 2


def test_custom_rules_order_streaming_and_audit_commands(
    spark, strata, lake, prefix, awkward_data, tmp_path
):
    def run_and_read(command):
        strata(f"{command} --save-to ~/{command.split()[0]}")
        return spark.read.parquet(f"{tmp_path}/{command.split()[0]}")

    (tmp_path / "rules").write_text(
        'Rules = [IsUnique "id_venda", ColumnLength "cpf" == 11]'
    )
    strata("check --table @silver.vendas --rules-path ~/rules")
    strata(
        "check-loads --tables @bronze.vendas --rules-path ~/rules --history-path ~/verdicts"
    )
    assert values(spark.read.parquet(f"{tmp_path}/verdicts"), "passed") == [False]

    spark.read.parquet(f"{awkward_data}/landing_json.parquet").write.parquet(
        f"{tmp_path}/inbox"
    )
    lake_args = f"--root ~ --name {prefix}"
    strata(f"stream-orders --input-path ~/inbox {lake_args} --checkpoint-path ~/state")
    streamed_rows = rows(spark.table(f"{prefix}_silver.vendas"))
    assert (
        run_and_read(f"dictionary --name {prefix}")
        .filter("description IS NULL")
        .isEmpty()
    )
    strata("unlock --root ~")
    strata(
        f"run {lake_args} --landing ~/landing --rebuild --rules-path ~/rules --on-fail block"
    )
    strata("verify --path ~/silver/vendas --table @silver.vendas")
    silver_df = spark.table(f"{prefix}_silver.vendas")
    assert rows(silver_df) == streamed_rows
    assert (
        silver_df.schema["mes"]
        .metadata["comment"]
        .endswith("Made from: vendas.data_venda")
    )
    sales_counts = (
        run_and_read(f"account {lake_args}").filter("tabela = 'vendas'").first()
    )
    assert sales_counts.n_passed + sales_counts.n_invalid == len(streamed_rows)
    requests_arg = f"--requests-path {awkward_data}/exclusoes.parquet"
    audit_df = run_and_read(
        f"audit-erasure {requests_arg} --paths ~/bronze/vendas ~/silver/vendas"
    )
    assert set(values(audit_df, "layer")) == {"bronze", "silver", "history"}


def test_csv_and_json_load_with_inferred_schema(spark, strata, tmp_path):
    write_landing_file(tmp_path, "csv/a.csv", "Batch ID,price", "1,2.5")
    write_landing_file(
        tmp_path,
        "json/a.json",
        '{"ID": 1, "Sold To": {"city": "Natal"}, "items": [{"n": 2}]}',
    )
    strata("infer-csv --input-path ~/csv --save-to ~/typed")
    strata("flatten-json --input-path ~/json --output-path ~/flat --keys ID")
    names = "typed", "flat", "flat_items"
    typed_df, flat_df, items_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in names
    )
    assert typed_df.dtypes == [("batch_id", "int"), ("price", "double")]
    assert flat_df.first().asDict() == {"id": 1, "sold_to_city": "Natal"}
    assert rows(items_df) == [(1, 0, 2)]


def test_derived_tables_match_reference_sql(
    spark, strata, prefix, awkward_data, tmp_path
):
    def read_table(name):
        return Table(spark, f"{tmp_path}/{name}").read()

    build_and_register_silver(spark, awkward_data, prefix)
    bronze_arg = "--bronze-db @bronze"
    silver_arg = "--silver-db @silver"
    registry_arg = f"--registry-path {awkward_data}/clientes_pii.parquet"
    strata(
        f"orders --messages-path {awkward_data}/landing_json.parquet --output-root ~"
    )
    strata(f"quarantine {bronze_arg} --valid-path ~/valid --quarantine-path ~/invalid")
    strata(f"mask-customers {bronze_arg} {registry_arg} --silver-path ~/masked")
    strata(f"top-customers {bronze_arg} {silver_arg} --gold-path ~/top")
    strata(
        f"mart {silver_arg} --gold-path ~/mart --dimensions ano canal --measures qtd_vendas receita"
    )
    strata(f"star {bronze_arg} {silver_arg} --gold-root ~/star --gold-db @gold")
    strata(f"customer-history {bronze_arg} {silver_arg} --gold-path ~/versions")

    assert_matches_sql(read_table("versions"), CUSTOMER_VERSIONS, awkward_data)
    assert_matches_sql(read_table("itens"), ORDER_ITEMS, awkward_data)
    assert_matches_sql(read_table("invalid"), QUARANTINED_SALES, awkward_data)
    assert_matches_sql(read_table("masked"), MASKED_CUSTOMERS, awkward_data)
    assert_matches_sql(read_table("top"), TOP_CUSTOMERS, awkward_data)
    fact_count = spark.table(f"{prefix}_gold.fato_vendas").count()
    assert (
        fact_count
        == read_table("valid").count()
        == sum(values(read_table("mart"), "qtd_vendas"))
    )


def test_report_runs_by_name(spark, strata, sample_data, tmp_path):
    strata(f"report --name referential_summary --dataset {sample_data} --save-to ~/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4
