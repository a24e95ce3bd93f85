"""The retail sales model described as data.

The export layout, the staged types and the warehouse tables are declared
here once; the builders in ``dimforge.operators`` and ``dimforge.plans`` read
these declarations instead of repeating column lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 50 export fields of one point-of-sale record, in file order.
EXPORT_FIELDS: tuple[str, ...] = (
    "source_id",
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "customer_pet_type",
    "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
    "product_name",
    "product_category",
    "product_price",
    "product_quantity",
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
    "pet_category",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
)

# Staged types of the 15 typed fields; every other field stays text.
INT_FIELDS = (
    "source_id",
    "customer_age",
    "product_quantity",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "product_reviews",
)
DECIMAL_FIELDS = {
    "product_price": (10, 2),
    "product_weight": (10, 2),
    "sale_total_price": (12, 2),
    "product_rating": (3, 1),
}
DATE_FIELDS = ("sale_date", "product_release_date", "product_expiry_date")
# Month/day/year with or without zero padding.
DATE_PATTERN = "M/d/yyyy"

# Fields that are typed but that no warehouse load reads.
UNUSED_ID_FIELDS = ("source_id", "sale_customer_id", "sale_seller_id", "sale_product_id")


def staged_type(name: str) -> str:
    """Spark SQL type of an export field after staging."""
    if name in INT_FIELDS:
        return "int"
    if name in DECIMAL_FIELDS:
        p, s = DECIMAL_FIELDS[name]
        return f"decimal({p},{s})"
    if name in DATE_FIELDS:
        return "date"
    return "string"


TYPED_FIELDS: tuple[str, ...] = tuple(f for f in EXPORT_FIELDS if staged_type(f) != "string")

LANDING_KEY = ("file_name", "record_no")
RAW_COLUMNS: tuple[str, ...] = ("raw_id", "file_name", "record_no") + EXPORT_FIELDS


@dataclass(frozen=True)
class RoleLocation:
    """How one role's place fields map onto the shared location dimension."""

    role: str
    country: str | None
    postal_code: str | None
    city: str | None
    state: str | None

    def place(self) -> dict[str, str | None]:
        return {
            "country": self.country,
            "postal_code": self.postal_code,
            "city": self.city,
            "state": self.state,
        }


PLACE_COLUMNS = ("country", "postal_code", "city", "state")

ROLE_LOCATIONS: dict[str, RoleLocation] = {
    "customer": RoleLocation("customer", "customer_country", "customer_postal_code", None, None),
    "seller": RoleLocation("seller", "seller_country", "seller_postal_code", None, None),
    "store": RoleLocation("store", "store_country", None, "store_city", "store_state"),
    "supplier": RoleLocation("supplier", "supplier_country", None, "supplier_city", None),
}


@dataclass(frozen=True)
class EntitySpec:
    """A dimension identified by an email, e.g. customers or stores.

    ``attributes`` maps dimension columns to staged columns, in table order
    around the email; ``links`` are the optional lookups (location, pet).
    """

    role: str
    table: str
    key: str
    email: str
    columns: tuple[tuple[str, str], ...]
    link_pet: bool = False

    @property
    def location(self) -> RoleLocation:
        return ROLE_LOCATIONS[self.role]


ENTITIES: dict[str, EntitySpec] = {
    "customer": EntitySpec(
        role="customer",
        table="dim_customer",
        key="customer_id",
        email="customer_email",
        columns=(
            ("first_name", "customer_first_name"),
            ("last_name", "customer_last_name"),
            ("age", "customer_age"),
            ("email", "customer_email"),
            ("location_id", None),
            ("pet_id", None),
            ("pet_name", "customer_pet_name"),
        ),
        link_pet=True,
    ),
    "seller": EntitySpec(
        role="seller",
        table="dim_seller",
        key="seller_id",
        email="seller_email",
        columns=(
            ("first_name", "seller_first_name"),
            ("last_name", "seller_last_name"),
            ("email", "seller_email"),
            ("location_id", None),
        ),
    ),
    "store": EntitySpec(
        role="store",
        table="dim_store",
        key="store_id",
        email="store_email",
        columns=(
            ("store_name", "store_name"),
            ("location_line", "store_location"),
            ("phone", "store_phone"),
            ("email", "store_email"),
            ("location_id", None),
        ),
    ),
    "supplier": EntitySpec(
        role="supplier",
        table="dim_supplier",
        key="supplier_id",
        email="supplier_email",
        columns=(
            ("supplier_name", "supplier_name"),
            ("contact_name", "supplier_contact"),
            ("email", "supplier_email"),
            ("phone", "supplier_phone"),
            ("address_line", "supplier_address"),
            ("location_id", None),
        ),
    ),
}

PET_COLUMNS = (("pet_type", "customer_pet_type"), ("pet_breed", "customer_pet_breed"))
CATEGORY_COLUMNS = (("category_name", "product_category"), ("pet_category", "pet_category"))

# Product attributes after category_id, as (dimension column, staged column).
PRODUCT_ATTRIBUTES = (
    ("stock_quantity", "product_quantity"),
    ("product_weight", "product_weight"),
    ("product_color", "product_color"),
    ("product_size", "product_size"),
    ("product_brand", "product_brand"),
    ("product_material", "product_material"),
    ("product_description", "product_description"),
    ("product_rating", "product_rating"),
    ("product_reviews", "product_reviews"),
    ("product_release_date", "product_release_date"),
    ("product_expiry_date", "product_expiry_date"),
)
PRODUCT_KEY = ("product_name", "category_id") + tuple(d for d, _ in PRODUCT_ATTRIBUTES)

FACT_COLUMNS = (
    "sale_id",
    "raw_id",
    "sale_date",
    "customer_id",
    "seller_id",
    "product_id",
    "store_id",
    "supplier_id",
    "unit_price",
    "sale_quantity",
    "sale_total_price",
)

# Tables of one warehouse run in model order, with their surrogate keys.
TABLE_ORDER: tuple[tuple[str, str], ...] = (
    ("raw_mock_data", "raw_id"),
    ("dim_location", "location_id"),
    ("dim_pet", "pet_id"),
    ("dim_product_category", "category_id"),
    ("dim_customer", "customer_id"),
    ("dim_seller", "seller_id"),
    ("dim_store", "store_id"),
    ("dim_supplier", "supplier_id"),
    ("dim_product", "product_id"),
    ("fact_sale", "sale_id"),
)
TABLE_NAMES = tuple(t for t, _ in TABLE_ORDER)
PRIMARY_KEYS = dict(TABLE_ORDER)

# Columns that must never be NULL, as (table, column).
REQUIRED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("dim_location", "location_role"),
    ("dim_customer", "email"),
    ("dim_seller", "email"),
    ("dim_store", "email"),
    ("dim_supplier", "email"),
    ("dim_product", "product_name"),
    ("dim_product", "category_id"),
    ("fact_sale", "raw_id"),
    ("fact_sale", "customer_id"),
    ("fact_sale", "seller_id"),
    ("fact_sale", "product_id"),
    ("fact_sale", "store_id"),
    ("fact_sale", "supplier_id"),
)

# Columns whose non-NULL values must be unique, as (table, column).
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("dim_customer", "email"),
    ("dim_seller", "email"),
    ("dim_store", "email"),
    ("dim_supplier", "email"),
    ("fact_sale", "raw_id"),
)

# Reference rules as (child table, child column, parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("dim_customer", "location_id", "dim_location", "location_id"),
    ("dim_seller", "location_id", "dim_location", "location_id"),
    ("dim_store", "location_id", "dim_location", "location_id"),
    ("dim_supplier", "location_id", "dim_location", "location_id"),
    ("dim_customer", "pet_id", "dim_pet", "pet_id"),
    ("dim_product", "category_id", "dim_product_category", "category_id"),
    ("fact_sale", "raw_id", "raw_mock_data", "raw_id"),
    ("fact_sale", "customer_id", "dim_customer", "customer_id"),
    ("fact_sale", "seller_id", "dim_seller", "seller_id"),
    ("fact_sale", "product_id", "dim_product", "product_id"),
    ("fact_sale", "store_id", "dim_store", "store_id"),
    ("fact_sale", "supplier_id", "dim_supplier", "supplier_id"),
)


@dataclass
class Warehouse:
    """The ten DataFrames of one warehouse run, keyed by table name."""

    tables: dict = field(default_factory=dict)

    def __getitem__(self, name: str):
        return self.tables[name]

    def __setitem__(self, name: str, df) -> None:
        self.tables[name] = df

    def __contains__(self, name: str) -> bool:
        return name in self.tables
