"""Declared schemas of the raw documents and the clean tables.

Raw documents are read with these declared schemas rather than inferred ones, so a
batch that happens to lack an optional nested field still reads (as NULL) instead
of failing.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEMBERS_DDL = "array<struct<user_email:string,user_name:string>>"

EVENT_DDL = (
    "struct<uri:string,name:string,status:string,start_time:string,end_time:string,"
    "event_type:string,created_at:string,location:struct<type:string,location:string>,"
    f"event_memberships:{MEMBERS_DDL},calendar_event:struct<external_id:string>>"
)

EVENT_PAGE_DDL = (
    f"collection array<{EVENT_DDL}>, pagination struct<next_page_token:string>"
)

EVENT_DETAIL_DDL = f"uri string, resource {EVENT_DDL}"

SCHEDULED_EVENT_DDL = (
    "struct<uri:string,name:string,start_time:string,end_time:string,event_type:string,"
    f"event_memberships:{MEMBERS_DDL}>"
)

WEBHOOK_BODY_DDL = (
    "event string, created_at string, payload struct<email:string,name:string,"
    "created_at:string,status:string,rescheduled:boolean,timezone:string,"
    f"scheduled_event:{SCHEDULED_EVENT_DDL}>"
)

SPEND_RECORD_DDL = "date string, channel string, spend string"

EVENT_TYPE_MAP_DDL = "event_type_uri string, channel string, campaign string"

SILVER_SPEND_COLUMNS = [
    "spend_date", "channel", "spend", "source_date", "source_pos", "source_file",
]

SILVER_EVENT_COLUMNS = [
    "source_file", "pos", "event_id", "event_name", "status", "start_time", "end_time",
    "duration_minutes", "event_type_uri", "event_created_at", "location_type",
    "location_detail", "organizer_email", "organizer_name", "calendar_event_id",
    "ingestion_date",
]

SILVER_INVITEE_COLUMNS = [
    "delivery_id", "received_at", "ingestion_date", "webhook_event", "webhook_created_at",
    "invitee_email", "invitee_name", "invitee_created_at", "invitee_status",
    "rescheduled", "timezone", "event_id", "event_name", "start_time", "end_time",
    "event_type_uri", "organizer_email", "organizer_name",
]


def ddl_schema(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType."""
    return T._parse_datatype_string(ddl)
