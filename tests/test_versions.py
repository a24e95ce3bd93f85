"""A warehouse with member versions: changed attributes neither refuse the refresh nor move a sale."""

from dimforge.operators.dimensions import entity_sources
from dimforge.model import ENTITIES
from dimforge.plans.staging import stage
from dimforge.plans.storage import RunStore
from dimforge.plans.warehouse import changed_emails, load_run, refresh
from tests.records import make_records


def test_each_sale_leads_to_its_own_version(spark, scratch):
    rows = [
        {}, {}, {"customer_age": "35"}, {"customer_pet_breed": None}, {"customer_country": None, "customer_postal_code": None},
        {"store_phone": "555-9"}, {"store_phone": None}, {"customer_email": None}, {"customer_pet_type": " ", "customer_pet_breed": None},
        {"customer_first_name": "ana"}, {"customer_country": "00123", "customer_postal_code": "Arvania"},
    ]
    refresh(spark, make_records(spark, rows), scratch, fingerprint="v", versioned=True)
    t = load_run(RunStore(spark, scratch).published_run())
    assert {r.table_name: r.changed_emails for r in changed_emails(t).collect()} == {
        "dim_customer": 1, "dim_seller": 0, "dim_store": 1, "dim_supplier": 0,
    }
    facts = t["fact_sale"].collect()
    staged = {r.raw_id: r.asDict() for r in stage(t["raw_mock_data"]).collect()}
    assert sorted(f.raw_id for f in facts) == [i for i in range(1, 12) if i != 8]
    places = {r.location_id: r for r in t["dim_location"].collect()}
    pets = {r.pet_id: (r.pet_type, r.pet_breed) for r in t["dim_pet"].collect()}
    customers = {r.customer_id: r for r in t["dim_customer"].collect()}
    stores = {r.store_id: r.phone for r in t["dim_store"].collect()}
    for f in facts:
        c, own = customers[f.customer_id], staged[f.raw_id]
        place = places.get(c.location_id)
        assert (c.first_name, c.age, c.email, place and place.country, place and place.postal_code) == tuple(
            own[f"customer_{n}"] for n in ("first_name", "age", "email", "country", "postal_code")
        )
        assert pets.get(c.pet_id, (None, None)) == (own["customer_pet_type"], own["customer_pet_breed"])
        assert stores[f.store_id] == own["store_phone"]
    tuples = {tuple(staged[f.raw_id][c] for c in entity_sources(ENTITIES["customer"])) for f in facts}
    assert len(customers) == len(tuples)
