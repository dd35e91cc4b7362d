"""Synthetic billing dataset small enough to compute expected results by hand."""

from tests.support import make_records

PLANS = make_records(
    "plan_id plan_name billing_cycle monthly_price tier_rank",
    ("SEED_M", "Seed", "Monthly", 19, 1),
    ("BUSH_M", "Bush", "Monthly", 49, 2),
    ("TREE_M", "Tree", "Monthly", 99, 3),
    ("SEED_A", "Seed", "Annual", 15, 1),
    ("FOREST_A", "Forest", "Annual", 208, 4),
)
CUSTOMERS = make_records(
    "customer_id signup_date region segment",
    ("C1", "2024-01-31", "East", "Shop"),
    ("C2", "2024-01-15", "East", "Shop"),
    ("C3", "2024-02-10", "West", "Studio"),
    ("C4", "2024-03-01", "West", "Factory"),
    ("C5", "2024-04-05", "South", "Shop"),
)
SUBSCRIPTIONS = make_records(
    "subscription_id customer_id plan_id billing_cycle start_date status end_date"
    " cancel_reason mrr",
    (
        "S1",
        "C1",
        "BUSH_M",
        "Monthly",
        "2024-01-31",
        "Churned",
        "2024-02-01",
        "Payment Failure",
        49,
    ),
    ("S2", "C2", "BUSH_M", "Monthly", "2024-01-15", "Active", None, None, 49),
    ("S3", "C3", "SEED_M", "Monthly", "2024-02-10", "Expired", "2024-05-10", None, 19),
    ("S4", "C4", "FOREST_A", "Annual", "2024-03-01", "Active", None, None, 208),
    (
        "S5",
        "C1",
        "SEED_M",
        "Monthly",
        "2024-06-01",
        "Churned",
        "2024-07-01",
        "Price",
        19,
    ),
)
# P7 has a null discount_pct, and P8 references a plan that is missing from dim_plans.
PAYMENTS = make_records(
    "payment_id subscription_id customer_id plan_id payment_date gross_amount discount_pct"
    " discount_amount net_amount status failure_reason recovered",
    ("P1", "S1", "C1", "BUSH_M", "2024-01-31", 49, 0, 0, 49, "Failed", "Old card", 0),
    (
        "P2",
        "S2",
        "C2",
        "TREE_M",
        "2024-01-15",
        99,
        0.15,
        14.85,
        84.15,
        "Success",
        None,
        0,
    ),
    ("P3", "S2", "C2", "BUSH_M", "2024-02-14", 49, 0.3, 14.7, 34.3, "Success", None, 0),
    ("P4", "S3", "C3", "SEED_M", "2024-02-10", 19, 0.5, 9.5, 9.5, "Success", None, 0),
    (
        "P5",
        "S3",
        "C3",
        "SEED_M",
        "2024-03-11",
        19,
        0.1,
        1.9,
        17.1,
        "Failed",
        "No funds",
        1,
    ),
    ("P6", "S4", "C4", "FOREST_A", "2024-03-01", 2496, 0, 0, 2496, "Success", None, 0),
    ("P7", "S5", "C1", "SEED_M", "2024-06-01", 19, None, 0, 19, "Success", None, 0),
    ("P8", "S5", "C1", "GONE", "2024-07-01", 19, 0, 0, 19, "Failed", "Old card", 0),
)
DOWNGRADES = make_records(
    "downgrade_id subscription_id customer_id downgrade_date old_plan_id new_plan_id old_mrr"
    " new_mrr mrr_lost",
    ("D1", "S2", "C2", "2024-02-14", "TREE_M", "BUSH_M", 99, 49, 50),
)
RENEWALS = make_records(
    "renewal_id subscription_id customer_id renewal_date plan_id renewed mrr",
    ("R1", "S3", "C3", "2024-03-11", "SEED_M", 1, 19),
    ("R2", "S3", "C3", "2024-04-10", "SEED_M", 0, 19),
    ("R3", "S3", "C3", "2024-05-10", "SEED_M", 0, 19),
    ("R4", "S2", "C2", "2024-02-14", "BUSH_M", 1, 49),
)

TABLES = {
    "dim_plans": PLANS,
    "dim_customers": CUSTOMERS,
    "fact_subscriptions": SUBSCRIPTIONS,
    "fact_payments": PAYMENTS,
    "fact_downgrades": DOWNGRADES,
    "fact_renewals": RENEWALS,
}
