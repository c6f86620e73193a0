"""Generate synthetic source tables of any size for demos and load tests.

Every value is derived from a hash of the seed, the column and the row id, so the output is
deterministic for a given seed regardless of partitioning.
"""

from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    floor,
    format_string,
    get,
    initcap,
    least,
    lit,
    lower,
    map_from_arrays,
    replace,
    sequence,
    when,
)

from strata.functions.draws import random_int, random_choice, uniform
from strata.functions.money import to_amount
from strata.functions.times import timestamp_ntz_literal
from strata.model import CUSTOMERS, PRODUCTS, SALES

# Values to sample from: channels, brands by category, regions, weighted quantities, list prices.
CHANNELS = ("online", "loja", "app", "telefone", "marketplace")
BRANDS = {
    "Eletronicos": ("Faisca", "Sinal Claro", "Vagalume"),
    "Vestuario": ("Fio de Prosa", "Retros"),
    "Casa": ("Alpendre", "Joao de Barro", "Soleira", "Tacho"),
    "Livros": ("Entrelinha", "Orelha", "Rodape"),
    "Beleza": ("Orvalho", "Pitanga", "Sereno"),
}
REGIONS = ("Sudeste", "Sul", "Nordeste", "Norte", "Centro-Oeste")
QUANTITIES = (1, 1, 1, 2, 2, 3, 4, 5, 10)
PRICES = (7.25, 18.60, 34.75, 72.40, 156.80, 318.15, 684.30, 1247.55, 2790.10)

_SYLLABLES = ("ba", "ce", "di", "fo", "gu", "la", "me", "ni", "ro", "sa", "te", "vi")
_ROWS_PER_FILE = 2_000_000


class DatasetSizes(NamedTuple):
    sales: int = 2000
    customers: int = 100
    products: int = 40


def _generate_word(seed: str, key: Column) -> Column:
    return initcap(
        concat(*[random_choice(_SYLLABLES, f"{seed}/{n}", key) for n in range(3)])
    )


def customers(spark: SparkSession, n_rows: int = 100, seed: int = 42) -> DataFrame:
    """Generate customers with ids starting at 1, a fake name and a uniformly sampled region."""
    key = col("id")
    name = concat_ws(
        " ",
        _generate_word(f"{seed}/first name", key),
        _generate_word(f"{seed}/last name", key),
    )
    return spark.range(1, n_rows + 1).select(
        key.alias("id_cliente"),
        name.alias("nome"),
        random_choice(REGIONS, f"{seed}/region", key).alias("regiao"),
    )


def with_personal_data(customers_df: DataFrame, seed: int = 42) -> DataFrame:
    """Add fake PII to customers: tax id (CPF), email, phone and city."""
    key = col("id_cliente")

    def generate_formatted_number(name: str, pattern: str, *limits: int) -> Column:
        parts = [
            random_int(limit, f"{seed}/{name}/{n}", key)
            for n, limit in enumerate(limits)
        ]
        return format_string(pattern, *parts)

    email_prefix = lower(replace("nome", lit(" "), lit(".")))
    return customers_df.withColumns(
        {
            "cpf": generate_formatted_number(
                "cpf", "%03d.%03d.%03d-%02d", 1000, 1000, 1000, 100
            ),
            "email": format_string("%s%d@example.invalid", email_prefix, key),
            "telefone": generate_formatted_number(
                "phone", "(00) %05d-%04d", 100_000, 10_000
            ),
            "cidade": concat(lit("Vila "), _generate_word(f"{seed}/city", key)),
        }
    )


def products(spark: SparkSession, n_rows: int = 40, seed: int = 42) -> DataFrame:
    """Generate products with ids from 1, a uniformly sampled category and one of its brands."""
    key = col("id")
    category = random_choice(list(BRANDS), f"{seed}/category", key)
    brands = map_from_arrays(
        lit(list(BRANDS)), array(*[lit(list(names)) for names in BRANDS.values()])
    )
    return spark.range(1, n_rows + 1).select(
        key.alias("id_produto"),
        category.alias("categoria"),
        random_choice(element_at(brands, category), f"{seed}/brand", key).alias(
            "marca"
        ),
    )


def sales(
    spark: SparkSession,
    n_rows: int = 2000,
    n_customers: int = 100,
    n_products: int = 40,
    *,
    until: datetime = datetime(2026, 7, 1),
    days: int = 90,
    seed: int = 42,
) -> DataFrame:
    """Generate valid sales with ids from 1, spread uniformly over the ``days`` before ``until``."""
    key = col("id")
    age = lit(timedelta(seconds=1)) * random_int(days * 86_400, f"{seed}/time", key)
    return spark.range(1, n_rows + 1).select(
        key.alias("id_venda"),
        (random_int(n_customers, f"{seed}/customer", key) + 1).alias("id_cliente"),
        (random_int(n_products, f"{seed}/product", key) + 1).alias("id_produto"),
        random_choice(QUANTITIES, f"{seed}/quantity", key).alias("quantidade"),
        random_choice(PRICES, f"{seed}/price", key).alias("valor_unit"),
        (timestamp_ntz_literal(until) - age).alias("data_venda"),
        random_choice(CHANNELS, f"{seed}/channel", key).alias("canal"),
    )


def inject_faults(sales_df: DataFrame, rate: float, seed: int = 42) -> DataFrame:
    """Corrupt a fraction of about ``2.5 * rate`` of the sales and duplicate the first sale.

    A fraction ``rate`` gets a negative price. Null customer ids, null prices and ids reused from
    earlier sales each affect a further ``rate / 2``.
    """
    if rate <= 0:
        return sales_df
    key = col("id_venda")
    fault_types = [
        "negative price",
        "negative price",
        "no customer",
        "no price",
        "reused id",
        "none",
    ]
    fault_index = least(
        floor(uniform(f"{seed}/fault", key) / (rate / 2)), lit(len(fault_types) - 1)
    )
    fault = get(lit(fault_types), fault_index.cast("int"))
    negative_price = to_amount(-100 - random_int(4901, f"{seed}/negative price", key))
    price = when(fault == "negative price", negative_price).when(
        fault != "no price", col("valor_unit")
    )
    earlier_id = random_int(key - 1, f"{seed}/earlier id", key) + 1
    with_duplicate = sales_df.withColumn(
        "_copy", explode(sequence(lit(0), (key == 1).cast("int")))
    )
    return with_duplicate.drop("_copy").withColumns(
        {
            "id_venda": when(fault == "reused id", earlier_id).otherwise(key),
            "id_cliente": when(fault != "no customer", col("id_cliente")),
            "valor_unit": price,
        }
    )


def write_landing_day(
    spark: SparkSession,
    landing_path: str,
    day: date,
    sizes: DatasetSizes = DatasetSizes(),
    fault_rate: float = 0.0,
    seed: int = 42,
    personal_data: bool = False,
) -> None:
    """Write CSVs to new ``<landing_path>/<table>/dt=<day>`` folders, with sales through ``day``."""
    until = datetime.combine(day + timedelta(days=1), time())
    customers_df = customers(spark, sizes.customers, seed)
    sales_df = inject_faults(
        sales(spark, *sizes, until=until, seed=seed), fault_rate, seed
    )
    tables = {
        SALES.name: (sales_df, sizes.sales),
        CUSTOMERS.name: (customers_df, sizes.customers),
        PRODUCTS.name: (products(spark, sizes.products, seed), sizes.products),
    }
    if personal_data:
        tables["clientes_pii"] = (
            with_personal_data(customers_df, seed),
            sizes.customers,
        )
    for name, (df, n_rows) in tables.items():
        writer = df.coalesce(n_rows // _ROWS_PER_FILE + 1).write
        writer = writer.options(header=True, timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
        writer.csv(f"{landing_path}/{name}/dt={day}")
