"""Loyalty jobs over a folder of tables; see :mod:`tiffin.plans.loyalty`."""

from tiffin.jobs import on_tables
from tiffin.plans import chances, loyalty, membership

customer_spend = on_tables(loyalty.customer_spend)
visit_days = on_tables(loyalty.visit_days)
first_purchase = on_tables(loyalty.first_purchase)
product_popularity = on_tables(loyalty.product_popularity)
product_buyers = on_tables(loyalty.product_buyers)
best_seller_buyers = on_tables(loyalty.best_seller_buyers)
favourite_product = on_tables(loyalty.favourite_product)
first_purchase_as_member = on_tables(loyalty.first_purchase_as_member)
last_purchase_before_membership = on_tables(loyalty.last_purchase_before_membership)
spend_before_membership = on_tables(loyalty.spend_before_membership)
customer_points = on_tables(loyalty.customer_points)
customer_product_points = on_tables(loyalty.customer_product_points)
top_points_product = on_tables(loyalty.top_points_product)
first_year_points = on_tables(loyalty.first_year_points)
first_year_points_per_user = on_tables(loyalty.first_year_points_per_user)
ranked_transactions = on_tables(loyalty.ranked_transactions)
ranked_member_transactions = on_tables(loyalty.ranked_member_transactions)
member_purchase_sequence = on_tables(loyalty.member_purchase_sequence)
monthly_revenue = on_tables(loyalty.monthly_revenue)
member_spend_before_after = on_tables(loyalty.member_spend_before_after)
product_revenue = on_tables(loyalty.product_revenue)
longest_visit_streak = on_tables(loyalty.longest_visit_streak)
membership_lag = on_tables(loyalty.membership_lag)
signup_retention = on_tables(loyalty.signup_retention)
membership_effect = on_tables(membership.membership_effect)
membership_propensity = on_tables(chances.membership_propensity)
