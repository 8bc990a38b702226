"""A shared Spark session and test data directories derived from the smallest sample."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from larder.cli import find_jobs
from larder.functions.times import DAY, HOUR
from larder.session import build_session, with_settings
from larder.settings import MAX_FRAME_ROWS, MIN_SLICE_ROWS
from larder.shop import AS_OF, tables
from larder.shop.tables import CUSTOMERS, HISTORIES, LABELS, PRODUCTS, TRANSACTIONS
from larder.shop.views import CUSTOMER_HISTORY, PRODUCT_HISTORY
from tests.support import (
    ALL_TABLES,
    append_input_file,
    make_feature_row,
    make_transaction,
    get_sample_table,
)

# Key and non-nullable columns, which the rough_dir fixture must not corrupt.
_PRESERVED_COLUMNS = {
    tables.TRANSACTIONS: set(),
    tables.CUSTOMERS: {"customer_id"},
    tables.PRODUCTS: {"product_id"},
    tables.LABELS: {"label_id"},
    tables.PUSHES: {"push_id", "push_mode"},
    tables.REQUESTS: {"request_id", "requested_at", "endpoint"},
    tables.SERVER_LOG: {"log_id", "logged_at", "http_method", "endpoint"},
    **{
        table: {*source.keys, *source.order}
        for source, table in tables.HISTORIES.items()
    },
}
_TABLES_WITHOUT_DUPLICATES = (
    tables.CUSTOMERS,
    tables.PRODUCTS,
    tables.LABELS,
    tables.REQUESTS,
)


@pytest.fixture(scope="session")
def spark():
    """Yield a Spark session in a non-UTC time zone, since results must not depend on the zone."""
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        # Above this limit, Spark evicts even recent skipped stages, which the cost tests look up.
        "spark.ui.retainedStages": "5000",
    }
    session = build_session("larder tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Provide a context manager that temporarily overrides session settings."""
    return partial(with_settings, spark)


@pytest.fixture(params=["whole", "sliced"])
def any_slicing(request, settings):
    """Run a test with default settings, then with even tiny groups split into slices or blocks."""
    skew_settings = {MIN_SLICE_ROWS.key: "1", MAX_FRAME_ROWS.key: "1"}
    with settings(skew_settings if request.param == "sliced" else {}):
        yield


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    """Write the sample data with injected nulls, duplicates and one skewed customer key."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for table in ALL_TABLES:
        rows = get_sample_table(table)
        if _PRESERVED_COLUMNS[table]:
            # Rows sharing a key must stay identical, so deduplicate now and add duplicates last.
            rows = rows.take(
                rows.to_pandas()
                .drop_duplicates(list(_PRESERVED_COLUMNS[table]))
                .index.to_numpy()
            )
        for i, field in enumerate(rows.schema):
            if field.name in _PRESERVED_COLUMNS[table]:
                continue
            values = rows[field.name]
            if field.name == "customer_id":
                values = pc.if_else(rng.random(len(rows)) < 1 / 3, "C00007", values)
            null_mask = rng.random(len(rows)) < 0.04
            rows = rows.set_column(
                i, field, values.take(pa.array(range(len(rows)), mask=null_mask))
            )
        append_input_file(output_dir, table, rows.take(rng.permutation(len(rows))))
        if table not in _TABLES_WITHOUT_DUPLICATES:
            append_input_file(
                output_dir,
                table,
                rows.take(rng.integers(len(rows), size=len(rows) // 10)),
            )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory in which every table is empty."""
    output_dir = tmp_path_factory.mktemp("empty")
    for table in ALL_TABLES:
        append_input_file(output_dir, table, get_sample_table(table).slice(0, 0))
    return str(output_dir)


@pytest.fixture
def shop(tmp_path):
    """Create a data and store directory: C1 and C2 have transactions, only C3 has input history."""
    append_input_file(
        tmp_path, CUSTOMERS, [{"customer_id": f"C{i}"} for i in (1, 2, 3, 4)]
    )
    append_input_file(tmp_path, PRODUCTS, [{"product_id": "P00001"}])
    append_input_file(
        tmp_path, TRANSACTIONS, [make_transaction(1, "C1", 10.0, AS_OF - 9 * DAY)]
    )
    append_input_file(
        tmp_path, TRANSACTIONS, [make_transaction(2, "C2", 20.0, AS_OF - HOUR)]
    )
    append_input_file(
        tmp_path,
        HISTORIES[CUSTOMER_HISTORY],
        [make_feature_row("C3", AS_OF - HOUR, 30.0)],
    )
    append_input_file(tmp_path, HISTORIES[PRODUCT_HISTORY], [])
    append_input_file(
        tmp_path, LABELS, [(i, f"C{i}", None, AS_OF) for i in (1, 2, 3, 4)]
    )
    return tmp_path


@pytest.fixture
def run(spark, shop):
    """Return a function that runs a job by name against the ``shop`` directory."""
    jobs = find_jobs()

    def run_job(name, **options):
        if "store_dir" in (jobs[name].__kwdefaults__ or {}):
            options["store_dir"] = str(shop)
        return jobs[name](spark, str(options.pop("data_dir", shop)), **options)

    return run_job
