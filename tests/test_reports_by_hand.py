"""Tests that compare every dashboard report with hand-calculated results on a small dataset."""

import pytest

from tests.support import TODAY, create_bronze_df, collect_sorted_tuples
from tillhouse.plans.mart import LiveMart
from tillhouse.reports.views import MASKED_VIEWS, OPEN_VIEWS

# Synthetic data: three orders with four line items, 11 units sold for 1750.00, and 45.00 refunded.
SOURCE_ROWS = {
    "stores": ["1,thilekot,Lane 1,120000,ana vel,2", "2,ormund,Lane 2,130000,,0"],
    "customers": [
        "1,thilekot,15-01-2020,Zevix Dre,02-09-1998,5550100002,Lane 3",
        "2,ormund,01-12-2022,Mo Quill,01-09-1963,5550100003,Lane 4",
    ],
    "employees": [
        "1,1,30000,Lor Ulz,Lane 5,ABCDE1234F,5550100004,sales,clerk",
        "2,1,20000,Tam Ock,Lane 6,,,sales,clerk",
    ],
    "products": ["1,Drinks,Tea,1,1,50.00", "2,Kitchen,Pot,1,1,300.00"],
    "promotions": ["1,10"],
    "orders": ["1,1,1,31-12-2023,", "2,1,1,02-01-2024,1", "3,2,1,02-01-2024,"],
    "order_items": [
        "1,1,1,Tea,2,100",
        "2,2,1,Tea,4,180",
        "3,2,2,Pot,1,270",
        "4,3,2,Pot,4,1200",
    ],
    "returns": ["1,2,45"],
    "payments": ["1,1,100", "2,2,450", "3,3,1000"],
    "shipments": ["1,1,delivered", "2,2,late", "3,3,shipped"],
}
EXPECTED_REPORTS = {
    "v_executive_kpi": [
        "1750.00|45.00|1705.00|3|11|568.33|3.7|25.00|50.00|50.00|1550.00|155.00"
    ],
    "v_annual_revenue": [
        "2023|100.00|0.00|100.00|1|2|100.00|None|None",
        "2024|1650.00|45.00|1605.00|2|9|802.50|100.00|1505.00",
    ],
    "v_monthly_revenue": [
        "2023|12|100.00|0.00|100.00|1|2|100.00|None|None",
        "2024|1|1650.00|45.00|1605.00|2|9|802.50|100.00|1505.00",
    ],
    "v_daily_revenue_kpi": [
        "2023-12-31|100.00|0.00|100.00|1|2|100.00|100.00|None",
        "2024-01-02|1650.00|45.00|1605.00|2|9|802.50|1705.00|1505.00",
    ],
    "v_product_performance": [
        "1|Tea|Drinks|50.00|6|235.00|39.17|13.78|1|50.00|Critical Return Risk|2",
        "2|Pot|Kitchen|300.00|5|1470.00|294.00|86.22|0|0.00|Healthy|1",
    ],
    "v_category_analysis": [
        "Drinks|6|235.00|13.78|39.17|1|50.00|High Return Risk|2",
        "Kitchen|5|1470.00|86.22|294.00|0|0.00|Healthy|1",
    ],
    "v_return_analysis": ["1|2|1|280.00|45.00|16.07|50.00|Critical Return Risk"],
    "v_promotional_lift": [
        "1|10|Low (1-10%)|5|2|450.00|405.00|90.00|216.67|-126.67|50.00|100.00|1"
    ],
    "v_customer_lifetime_value": [
        "1|Zevix Dre|5550100002|Thilekot|56|2|505.00|7|252.50|14.29|Bronze|2",
        "2|Mo Quill|5550100003|Ormund|21|1|1200.00|4|1200.00|0.00|Silver|1",
    ],
    "v_labor_efficiency_kpi": [
        "1|Thilekot|Ana Vel|2|1705.00|3|852.50|Underperforming|1|50000|0.03",
        "2|Ormund|Unassigned|0|0.00|0|None|No Staff Data|2|None|None",
    ],
    "v_store_performance": [
        "1|Thilekot|120000|Ana Vel|1705.00|11|3|568.33|25.00|50.00|Needs Attention|1",
        "2|Ormund|130000|Unassigned|0.00|0|0|None|None|None|No Data|2",
    ],
    "v_shipment_performance": [
        "1|Thilekot|120000|Ana Vel|3|1|2|1|50.00|50.00|Critical Bottleneck|1",
        "2|Ormund|130000|Unassigned|0|0|0|0|None|None|No Resolved Data|2",
    ],
    "customers_segmentation_vw": [
        "1|Thilekot|2020-01-15|Zevix Dre|5550100002|25|18-25 (Gen Z)|True",
        "2|Ormund|2022-12-01|Mo Quill|5550100003|61|60+ (Seniors)|True",
    ],
    "employees_secure_vw": [
        "1|1|SALES|Clerk|Lor Ulz|Lane 5|5550100004|ABCDE1234F|30000|Band B (25-50K)|True",
        "2|1|SALES|Clerk|Tam Ock|Lane 6|None|None|20000|Band A (< 25K)|True",
    ],
}


@pytest.fixture(scope="module")
def mart(spark):
    def build_raw_df(entity):
        records = (
            [value or None for value in line.split(",")]
            for line in SOURCE_ROWS[entity.name]
        )
        return create_bronze_df(
            spark, entity, *(("2023-01-01", *record) for record in records)
        )

    return LiveMart(build_raw_df, TODAY)


@pytest.mark.parametrize("view", [*OPEN_VIEWS, *MASKED_VIEWS])
def test_report_matches_hand_calculated_values(mart, view):
    is_unmasked = view in OPEN_VIEWS
    report = (
        OPEN_VIEWS[view](mart)
        if is_unmasked
        else MASKED_VIEWS[view](mart, ["SYSADMIN"])
    )
    rows = collect_sorted_tuples(
        report.drop("caller_role", "customer_sk", "employee_sk")
    )
    assert ["|".join(map(str, row)) for row in rows] == EXPECTED_REPORTS[view]
