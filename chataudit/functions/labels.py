"""Event labels: the fixed lookup of raw request types and the contextual rules.

The lookup, its inverse and the metric names are values the service defines;
they are stated here once, as data, and turned into column expressions.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from chataudit.functions.columns import col, is_blank, strip

#: Raw request type (upper case) -> event label, the service's 13-entry lookup.
SIMPLE_LABELS = {
    "LOGIN": "auth.login",
    "HI": "auth.session_start",
    "BYE": "auth.logout",
    "REG": "auth.register",
    "PUB": "message.create",
    "EDIT": "message.edit",
    "DEL": "message.delete",
    "HDEL": "message.hard_delete",
    "CREATE": "topic.create",
    "DELETE": "topic.delete",
    "JOIN": "subscription.join",
    "LEAVE": "subscription.leave",
    "ROLE": "subscription.role_change",
}

#: Event label -> raw request type, the inverse used by type filters.
LABEL_TO_RAW = {label: raw for raw, label in SIMPLE_LABELS.items()}

#: Raw request types that also exist as message actions, for type filters on messages.
RAW_TO_MESSAGE_ACTION = {"PUB": "CREATE", "EDIT": "UPDATE", "DEL": "DELETE", "HDEL": "DELETE"}

#: Message action -> raw type used to label message records.
MESSAGE_ACTION_TO_RAW = {"CREATE": "PUB", "UPDATE": "EDIT", "DELETE": "DEL"}

#: Subscription action (upper case) -> label; others become ``subscription.<lower action>``.
SUBSCRIPTION_LABELS = {
    "CREATE": "subscription.join",
    "UPDATE": "subscription.role_change",
    "DELETE": "subscription.leave",
}

#: Metric names with their own raw type; other metrics use the text after the last dot.
METRIC_RAW_TYPES = {
    "message.create": "PUB",
    "message.delete": "DEL",
    "auth.login": "LOGIN",
    "auth.register": "REG",
    "topic.create": "CREATE",
}


def _lookup(mapping: dict, key: Column) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])[key]


def simple_label(msg_type: "str | Column") -> Column:
    """Label by the 13-entry lookup on the upper-cased, untrimmed type.

    Anything else is ``unknown.<msg_type>`` with the original case; NULL reads as ''.
    """
    raw = F.coalesce(col(msg_type), F.lit(""))
    return F.coalesce(_lookup(SIMPLE_LABELS, F.upper(raw)), F.concat(F.lit("unknown."), raw))


def event_label(
    msg_type: "str | Column",
    sub_topic: "str | Column | None" = None,
    get_what: "str | Column | None" = None,
    set_topic: "str | Column | None" = None,
    del_what: "str | Column | None" = None,
) -> Column:
    """Canonical event type of a request, using its context for SUB, DEL, GET and SET."""
    none = F.lit(None).cast("string")
    raw = F.coalesce(col(msg_type), F.lit(""))
    t = F.upper(raw)
    sub = F.lower(F.coalesce(strip(col(sub_topic) if sub_topic is not None else none), F.lit("")))
    dele = F.upper(F.coalesce(strip(col(del_what) if del_what is not None else none), F.lit("")))
    get = F.lower(F.coalesce(strip(col(get_what) if get_what is not None else none), F.lit("")))
    set_t = col(set_topic) if set_topic is not None else none

    sub_label = (
        F.when(sub == "new", "topic.create")
        .when(sub == "me", "subscription.me")
        .when(sub == "fnd", "search.query")
        .when(sub.startswith("grp") | sub.startswith("usr"), "subscription.join")
        .otherwise("subscription.update")
    )
    del_label = (
        F.when(dele.isin("MSG", ""), "message.delete")
        .when(dele == "TOPIC", "topic.delete")
        .when(dele == "SUB", "subscription.leave")
        .when(dele == "USER", "account.delete")
        .when(dele == "CRED", "credential.delete")
        .otherwise(F.concat(F.lit("unknown."), raw))
    )
    get_label = (
        F.when(get.contains("sub"), "subscription.read")
        .when(
            get.contains("cred")
            & ~(get.contains("desc") | get.contains("data") | get.contains("tags")),
            "credential.read",
        )
        .otherwise("topic.read")
    )
    set_label = F.when(is_blank(set_t), "account.update").otherwise("topic.update")
    return (
        F.when(t == "SUB", sub_label)
        .when(t == "DEL", del_label)
        .when(t == "GET", get_label)
        .when(t == "SET", set_label)
        .otherwise(simple_label(raw))
    )


def message_raw_type(action: "str | Column") -> Column:
    """PUB, EDIT or DEL for CREATE, UPDATE or DELETE; any other action as it is."""
    a = col(action)
    return F.coalesce(_lookup(MESSAGE_ACTION_TO_RAW, a), a)


def subscription_label(action: "str | Column") -> Column:
    a = F.coalesce(col(action), F.lit(""))
    return F.coalesce(
        _lookup(SUBSCRIPTION_LABELS, F.upper(a)),
        F.concat(F.lit("subscription."), F.lower(a)),
    )


def metric_raw_type(metric: str) -> str:
    """Raw request type a time-series metric counts (``auth.logout`` looks for LOGOUT)."""
    if metric in METRIC_RAW_TYPES:
        return METRIC_RAW_TYPES[metric]
    return metric.rsplit(".", 1)[-1].upper()


def raw_type_for_label(label: str) -> str:
    """Raw request type of one of the 13 labels; any other label is an error."""
    if label not in LABEL_TO_RAW:
        raise ValueError(f"unknown event type: {label!r}")
    return LABEL_TO_RAW[label]
