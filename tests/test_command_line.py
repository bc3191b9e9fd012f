"""End-to-end CLI tests: build a warehouse, query it, land more files and refresh."""

from decimal import Decimal

import pytest

from tests.support import collect_sorted_tuples
from tillhouse.cli import main

# Synthetic retail data with one valid row per table.
FIRST_EXPORT = {
    "orders": "1,1,1,30-08-2024,1\nx,1,1,30-08-2024,",
    "order_items": "1,1,1,Tea (P-1),2,100.00",
    "payments": "1,1,100.00",
    "shipments": "1,1,shipped",
    "stores": "1,thilekot,Lane 1,120000,ana vel,3",
    "suppliers": "1,india,Tarzu,5550100001,a@example.com,Lane 2",
    "customers": "1,thilekot,01-01-2020,Zevix Dre,01-01-1990,5550100002,Lane 3",
    "employees": "1,1,30000,Lor Ulz,Lane 4,ABCDE1234F,5550100003,sales,clerk",
    "products": "1,Drinks,Tea,1,1,50.00",
    "categories": "1,drinks",
    "promotions": "1,10",
}
NEXT_DAY_EXPORT = {
    "orders": "2,1,1,02-09-2024,",
    "returns": "1,1,30.00",
    "shipments": "2,2,held",
}


def test_build_query_and_refresh(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    warehouse_dir = str(tmp_path / "warehouse")

    def write_landing_files(file_name: str, csv_by_table: dict[str, str]) -> None:
        for table, lines in csv_by_table.items():
            (landing_dir / f"raw_{table}").mkdir(parents=True, exist_ok=True)
            (landing_dir / f"raw_{table}" / file_name).write_text(f"header\n{lines}\n")

    def run_cli(now: str, *args: str) -> str:
        main(["--now", now, *args, "--warehouse", warehouse_dir])
        return capsys.readouterr().out

    write_landing_files("first.csv", FIRST_EXPORT)
    build_output = run_cli("2024-09-01T06:00", "build", "--landing", str(landing_dir))
    assert "dead_letter raw_orders 1" in " ".join(build_output.split())
    assert (
        run_cli("2024-09-01T06:00", "build", "--landing", str(landing_dir))
        == build_output
    )
    stores_df = spark.table("v_store_performance")
    assert collect_sorted_tuples(stores_df, "store_manager", "total_revenue") == [
        ("*** MASKED ***", Decimal(100))
    ]

    write_landing_files("second.csv", NEXT_DAY_EXPORT)
    run_cli("2024-09-02T06:00", "refresh", "--catch-up", "--landing", str(landing_dir))
    assert "true" not in run_cli("2024-09-02", "backlog")
    assert "1 rows released" in run_cli("2024-09-02", "approve", "held")
    run_cli("2024-09-02", "compact")
    query_output = run_cli(
        "2024-09-02", "sql", "--role", "HR_ROLE", "SELECT * FROM v_store_performance"
    )
    assert "|AnaVel|70.00|2|2|35.00|" in query_output.replace(" ", "")
    assert not spark.catalog.tableExists("dim_employees")
    max_date_query = "SELECT max(calendar_date) FROM dim_date"
    assert "2024-09-02" in run_cli(
        "2024-09-02", "sql", "--unmasked-tables", max_date_query
    )


def test_missing_directories_raise_and_create_no_tables(spark, tmp_path):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    with pytest.raises(FileNotFoundError, match="no files"):
        main(["build", "--landing", str(tmp_path / "mistyped"), *warehouse_args])
    with pytest.raises(LookupError, match="has no table"):
        main(["sql", "SELECT 1", *warehouse_args])
