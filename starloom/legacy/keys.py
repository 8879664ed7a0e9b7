"""SQL expressions that derive the legacy model's natural keys and source IDs from staged rows."""

from starloom.functions.text import business_key, tidy

TERRITORY_KEY = business_key("sales_territory_key", prefix="AW")
EMPLOYEE_KEY = business_key("employee_id", prefix="AW")
RESELLER = business_key("reseller_key", prefix="AW")
STORE = business_key("entity_key", prefix="CT")
RESELLER_PRODUCT_KEY = business_key("product_key", prefix="AW")
ONLINE_PRODUCT_KEY = business_key("product_description", prefix="CT")


def source_id(label: str, value: str) -> str:
    """Build a source ID from a label and a normalised value, e.g. 'ENTITY_KEY=17'."""
    return f"concat('{label}=', {tidy(value)})"
