"""Builders for the four kinds of dimension in the model.

* role dimension: places of several roles unpivoted into one table;
* attribute dimension: distinct value pairs (pets, product categories);
* entity dimension: members identified by an email, with optional links;
* product dimension: distinct full attribute tuples linked to a category.

Every builder deduplicates before it looks anything up, because lookups are
one-to-one and distinct rows are far fewer than sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.predicates import null_safe_match, require_any
from dimforge.model import (
    CATEGORY_COLUMNS,
    PET_COLUMNS,
    PLACE_COLUMNS,
    PRODUCT_ATTRIBUTES,
    PRODUCT_KEY,
    ROLE_LOCATIONS,
    EntitySpec,
)
from dimforge.operators.keys import number_rows


class ConflictingAttributes(RuntimeError):
    """One natural key carries more than one attribute set."""


def role_places(staged: DataFrame, roles=tuple(ROLE_LOCATIONS), *, keep=()) -> DataFrame:
    """Unpivot each staged row into one place tuple per role, in one scan."""
    structs = []
    for role in roles:
        spec = ROLE_LOCATIONS[role]
        fields = [F.lit(role).alias("location_role")]
        for col, src in spec.place().items():
            fields.append((F.col(src) if src else F.lit(None).cast("string")).alias(col))
        structs.append(F.struct(*fields))
    return staged.select(*keep, F.inline(F.array(*structs)))


def location_members(staged: DataFrame, *, keep=()) -> DataFrame:
    """Distinct non-empty places per role, NULL equal to NULL.

    Here and below, members are distinct together with the staged columns ``keep``.
    """
    return role_places(staged, keep=keep).filter(require_any(PLACE_COLUMNS)).distinct()


def build_location(staged: DataFrame) -> DataFrame:
    members = location_members(staged)
    order = ["location_role", *PLACE_COLUMNS]
    return number_rows(members, order, "location_id", split_ties=False).select(
        "location_id", *order
    )


def pair_members(staged: DataFrame, columns, *, keep=()) -> DataFrame:
    """Distinct pairs with at least one value present, renamed for the dimension."""
    picked = staged.select(*keep, *[F.col(src).alias(dst) for dst, src in columns])
    return picked.filter(require_any([d for d, _ in columns])).distinct()


def build_pair_dimension(staged: DataFrame, columns, key: str) -> DataFrame:
    members = pair_members(staged, columns)
    names = [d for d, _ in columns]
    return number_rows(members, names, key, split_ties=False).select(key, *names)


def build_pet(staged: DataFrame) -> DataFrame:
    return build_pair_dimension(staged, PET_COLUMNS, "pet_id")


def build_category(staged: DataFrame) -> DataFrame:
    return build_pair_dimension(staged, CATEGORY_COLUMNS, "category_id")


def lookup_location(df: DataFrame, location: DataFrame, role: str, how: str = "left") -> DataFrame:
    """Attach ``location_id`` of the row's place in one role; unmatched rows keep NULL.

    The role slice is filtered before the join; its unused place columns are
    NULL by construction.
    """
    spec = ROLE_LOCATIONS[role]
    place = spec.place()
    used = {c: s for c, s in place.items() if s is not None}
    unused = [c for c, s in place.items() if s is None]
    cond = F.col("location_role") == role
    for c in unused:
        cond = cond & F.col(c).isNull()
    sliced = location.filter(cond).select(
        "location_id", *[F.col(c).alias("__loc_" + c) for c in used]
    )
    match = null_safe_match([(df[s], sliced["__loc_" + c]) for c, s in used.items()])
    return df.join(sliced, match, how).drop(*["__loc_" + c for c in used])


def lookup_pair(df: DataFrame, dim: DataFrame, columns, key: str, how: str) -> DataFrame:
    """Attach ``key`` of the dimension pair equal to the row's pair, NULL matching NULL."""
    renamed = dim.select(key, *[F.col(d).alias("__d_" + d) for d, _ in columns])
    match = null_safe_match([(df[s], renamed["__d_" + d]) for d, s in columns])
    return df.join(renamed, match, how).drop(*["__d_" + d for d, _ in columns])


def entity_sources(spec: EntitySpec) -> list[str]:
    """Staged columns that make up one entity's attribute tuple (with place and pet values)."""
    cols = [s for _, s in spec.columns if s is not None]
    cols += [s for s in spec.location.place().values() if s is not None]
    if spec.link_pet:
        cols += [s for _, s in PET_COLUMNS]
    seen, out = set(), []
    for c in cols:
        if c not in seen:
            seen.add(c)
            out.append(c)
    return out


def entity_versions(staged: DataFrame, spec: EntitySpec, *, keep=()) -> DataFrame:
    """Distinct attribute tuples of rows naming the entity's email."""
    return staged.filter(F.col(spec.email).isNotNull()).select(*keep, *entity_sources(spec)).distinct()


def email_conflicts(versions: DataFrame, spec: EntitySpec) -> DataFrame:
    """Emails with more than one distinct tuple among ``versions``."""
    return (
        versions.groupBy(F.col(spec.email).alias("email"))
        .agg(F.count(F.lit(1)).alias("versions"))
        .filter("versions > 1")
    )


def assert_no_conflicts(versions: DataFrame, spec: EntitySpec) -> None:
    bad = email_conflicts(versions, spec).limit(5).collect()
    if bad:
        sample = ", ".join(r["email"] for r in bad)
        raise ConflictingAttributes(
            f"{spec.table}: emails with conflicting attributes, e.g. {sample}"
        )


def entity_members(versions: DataFrame, spec: EntitySpec, location: DataFrame, pet: DataFrame | None, *, keep=()) -> DataFrame:
    """Resolve links of distinct entity tuples and shape them as dimension rows."""
    linked = lookup_location(versions, location, spec.role)
    if spec.link_pet:
        linked = lookup_pair(linked, pet, PET_COLUMNS, "pet_id", "left")
    cols = [*keep]
    for dst, src in spec.columns:
        cols.append(F.col(dst) if src is None else F.col(src).alias(dst))
    return linked.select(*cols)


def build_entity(
    staged: DataFrame,
    spec: EntitySpec,
    location: DataFrame,
    pet: DataFrame | None = None,
    *,
    check: bool = True,
) -> DataFrame:
    """One member per email; fails when an email has two attribute sets.

    Without ``check`` each attribute set of an email becomes a member.
    """
    versions = entity_versions(staged, spec)
    if check:
        versions = versions.checkpoint(eager=True)
        assert_no_conflicts(versions, spec)
    members = entity_members(versions, spec, location, pet)
    names = [d for d, _ in spec.columns]
    order = ["email"] if check else ["email", *[n for n in names if n != "email"]]
    return number_rows(members, order, spec.key, split_ties=False).select(spec.key, *names)


def version_digest(spec: EntitySpec) -> Column:
    """One value for an entity's whole attribute tuple, to find a member without moving all attributes.

    JSON names each value and leaves out NULLs, so different tuples never read alike.
    """
    return F.md5(F.to_json(F.struct(*entity_sources(spec))))


def version_members(dim: DataFrame, spec: EntitySpec, location: DataFrame, pet: DataFrame) -> DataFrame:
    """Member keys by the digest of their attributes, in the column ``email``."""
    places = location.select("location_id", *[F.col(c).alias(s) for c, s in spec.location.place().items() if s])
    rows = dim.join(places, "location_id", "left")
    if spec.link_pet:
        rows = rows.join(pet.select("pet_id", *[F.col(d).alias(s) for d, s in PET_COLUMNS]), "pet_id", "left")
    # Attributes go back under their staged names.
    given = {s: F.col(d).alias(s) for d, s in spec.columns if s}
    rows = rows.select(spec.key, *[given.get(s, F.col(s)) for s in entity_sources(spec)])
    return rows.select(spec.key, version_digest(spec).alias("email"))


PRODUCT_SOURCES = ("product_name", "product_category", "pet_category") + tuple(
    s for _, s in PRODUCT_ATTRIBUTES
)


def product_versions(staged: DataFrame, *, keep=()) -> DataFrame:
    """Distinct staged product tuples that can become products."""
    return (
        staged.filter(F.col("product_name").isNotNull())
        .filter(require_any(["product_category", "pet_category"]))
        .select(*keep, *PRODUCT_SOURCES)
        .distinct()
    )


def product_members(versions: DataFrame, category: DataFrame, *, keep=()) -> DataFrame:
    linked = lookup_pair(versions, category, CATEGORY_COLUMNS, "category_id", "inner")
    return linked.select(
        *keep,
        "product_name",
        "category_id",
        *[F.col(s).alias(d) for d, s in PRODUCT_ATTRIBUTES],
    )


def build_product(staged: DataFrame, category: DataFrame) -> DataFrame:
    members = product_members(product_versions(staged), category)
    return number_rows(members, list(PRODUCT_KEY), "product_id", split_ties=False).select(
        "product_id", *PRODUCT_KEY
    )


def product_lookup(product: DataFrame, category: DataFrame) -> DataFrame:
    """Products with their category pair, keyed by the staged column names."""
    joined = product.join(category, "category_id")
    return joined.select(
        "product_id",
        "product_name",
        F.col("category_name").alias("product_category"),
        "pet_category",
        *[F.col(d).alias(s) for d, s in PRODUCT_ATTRIBUTES],
    )
