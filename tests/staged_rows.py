"""Synthetic staging rows and load run timestamps for tests."""

from datetime import datetime

MARCH, APRIL, MAY = (datetime(2024, month, 1) for month in (3, 4, 5))


def make_staged_sale(key: int, day: str | None = "2024-02-10", **overrides) -> dict:
    """Build a staged online sale with optional column overrides."""
    return {
        "online_sales_key": key,
        "full_date": day,
        "sales_amount": 10,
        "unit_cost": 4,
        "customer_label": "C1",
        "occupation": "Baker",
        "product_description": "Kettle",
        "entity_key": 5,
        **{
            "city_name": "Oslo",
            "region_country_name": "Norway",
            "geography_type": "City",
        },
        **overrides,
    }


def line(order_number: str, **overrides) -> dict:
    """Build a staged reseller order line with optional column overrides."""
    return {
        "sales_order_number": order_number,
        "sales_order_date": "2024-01-20",
        "total_sales": 100,
        **{"product_key": 1, "product_name": "Kettle"},
        **{"reseller_key": 7, "reseller_city": "Oslo", "reseller_country": "Norway"},
        **{"employee_id": "E1", "target": 500, "target_date": "2024-01-01"},
        **overrides,
    }
