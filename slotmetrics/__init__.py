"""slotmetrics: meeting-booking and marketing-spend analytics on Spark.

Raw scheduling-API pages, booking webhooks and daily ad-spend files are cleaned into
silver tables, modelled as a small star schema (an event-type dimension and facts
for bookings, invitee deliveries and spend) and summarised into KPIs such as cost
per booking, booking trends and staff workload.  Everything is expressed with the
DataFrame API so that Spark plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"
