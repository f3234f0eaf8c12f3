"""Run settings and the fixed vocabulary of the workflow store.

Everything a job needs to know about the store lives in one frozen object so that the
operators serve any store laid out the same way.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Object type keys used by the workflow service.
REQUEST_TYPE = 26
APPROVAL_TYPE = 2
APPROVAL_RESPONSE_TYPE = 3
PERSON_TYPE = 24
GROUP_TYPE = 15
POLICY_RULE_TYPE = 19

# Attribute key of DisplayName; an object without a row of it is never archived.
DISPLAY_NAME_KEY = 66

# Request statuses after which a request no longer changes.
TERMINAL_STATUSES = ("Completed", "Failed", "Denied", "PostProcessingError")

# Display names of the built-in service accounts, whose requests are not user requests.
SERVICE_ACCOUNTS = (
    "Identity Manager Service Account",
    "IdentityService, Service",
    "EventBroker, Service",
    "Built-in Synchronization Account",
)

# Wide columns of the request log before renaming, in log order.
REQUEST_PIVOT_ATTRIBUTES = (
    "Creator",
    "CreatorName",
    "CreatedTime",
    "Operation",
    "Target",
    "TargetName",
    "TargetObjectType",
    "RequestStatus",
    "ObjectID",
)

# Value of the ObjectType attribute that marks an approval response.
RESPONSE_OBJECT_TYPE = "ApprovalResponse"

# Upper edges, in hour boundaries crossed, of the first three approval-latency buckets.
LATENCY_EDGES = (12, 24, 48)

# XPath of the children of a RequestParameter fragment, and the cut applied to their text.
PROPERTY_PATH = "/RequestParameter/PropertyName"
VALUE_PATH = "/RequestParameter/Value"
OPERATION_PATH = "/RequestParameter/Operation"
XML_TEXT_LIMIT = 250


@dataclass(frozen=True)
class ArchiveConfig:
    """Parameters of one archive run.

    ``offset_hours`` moves stored UTC times to reporting-local wall clock; ``keep_seconds``
    keeps the seconds that the archive otherwise drops; ``as_of`` is read once per run.
    """

    offset_hours: int = 0
    keep_seconds: bool = False
    as_of: dt.date | None = None
    days_back: int = 1
    request_type: int = REQUEST_TYPE
    approval_types: tuple[int, ...] = (APPROVAL_TYPE, APPROVAL_RESPONSE_TYPE)
    display_name_key: int = DISPLAY_NAME_KEY
    terminal_statuses: tuple[str, ...] = TERMINAL_STATUSES
    service_accounts: tuple[str, ...] = SERVICE_ACCOUNTS
    latency_edges: tuple[int, ...] = LATENCY_EDGES
    # A key with more references than this is spread over several tasks.
    rows_per_task: int = 200_000

    def reporting_day(self) -> dt.date:
        """The day the totals describe: ``as_of`` minus ``days_back`` (``as_of`` defaults to today)."""
        as_of = self.as_of or dt.date.today()
        return as_of - dt.timedelta(days=self.days_back)

    def with_clock(self) -> "ArchiveConfig":
        """A copy whose ``as_of`` is fixed, so that one run never straddles midnight."""
        if self.as_of is not None:
            return self
        return replace(self, as_of=dt.date.today())
