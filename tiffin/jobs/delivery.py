"""Delivery jobs over a folder of tables; see :mod:`tiffin.plans.delivery`."""

from tiffin.jobs import on_tables
from tiffin.plans import chances, combinations, delivery, forecast, segments, workload

items_ordered = on_tables(delivery.items_ordered)
ordering_customers = on_tables(delivery.ordering_customers)
distinct_orders = on_tables(delivery.distinct_orders)
driver_deliveries = on_tables(delivery.driver_deliveries)
driver_completed_orders = on_tables(delivery.driver_completed_orders)
delivered_by_item = on_tables(delivery.delivered_by_item)
customer_item_mix = on_tables(delivery.customer_item_mix)
largest_delivered_order = on_tables(delivery.largest_delivered_order)
customisation_by_customer = on_tables(delivery.customisation_by_customer)
fully_customised_items = on_tables(delivery.fully_customised_items)
items_by_hour = on_tables(delivery.items_by_hour)
orders_by_weekday = on_tables(delivery.orders_by_weekday)
weekday_hour_units = on_tables(delivery.weekday_hour_units)
monthly_order_volume = on_tables(delivery.monthly_order_volume)
driver_pickup_time = on_tables(delivery.driver_pickup_time)
preparation_time_by_order = on_tables(delivery.preparation_time_by_order)
prep_time_by_order_size = on_tables(delivery.prep_time_by_order_size)
prep_time_correlation = on_tables(delivery.prep_time_correlation)
customer_distance = on_tables(delivery.customer_distance)
delivery_time_spread = on_tables(delivery.delivery_time_spread)
delivery_speed = on_tables(delivery.delivery_speed)
driver_success_rate = on_tables(delivery.driver_success_rate)
delivery_status_rules = on_tables(delivery.delivery_status_rules)
cancellation_breakdown = on_tables(delivery.cancellation_breakdown)
unparsed_measures = on_tables(delivery.unparsed_measures)
driver_scorecard = on_tables(delivery.driver_scorecard)
daily_delivery_kpis = on_tables(delivery.daily_delivery_kpis)
driver_activity = on_tables(delivery.driver_activity)
customer_delivery_profile = on_tables(delivery.customer_delivery_profile)
item_delivery_rate = on_tables(delivery.item_delivery_rate)
ingredient_demand = on_tables(delivery.ingredient_demand)
duration_per_km_fit = on_tables(delivery.duration_per_km_fit)
roll_combinations = on_tables(combinations.roll_combinations)
driver_workload = on_tables(workload.driver_workload)
kitchen_tickets = on_tables(workload.kitchen_tickets)
cancellation_risk_model = on_tables(chances.cancellation_risk_model)
customer_segments = on_tables(segments.customer_segments)
order_volume_forecast = on_tables(forecast.order_volume_forecast)
