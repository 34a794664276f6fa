"""Event labels: the fixed lookup and the contextual rules."""

from pyspark.sql import functions as F

from chataudit.functions.labels import event_label, metric_raw_type, simple_label


def labels(spark, rows):
    df = spark.createDataFrame(rows, "msg_type string, sub_topic string, get_what string, "
                                     "set_topic string, del_what string")
    out = df.select(event_label("msg_type", "sub_topic", "get_what", "set_topic", "del_what").alias("l"))
    return [r.l for r in out.collect()]


def test_simple_lookup_case_and_padding(spark):
    df = spark.createDataFrame([("LOGIN",), ("pub",), (" PUB",), ("",), (None,), ("PING",)], "t string")
    got = [r[0] for r in df.select(simple_label("t")).collect()]
    assert got == ["auth.login", "message.create", "unknown. PUB", "unknown.", "unknown.", "unknown.PING"]


def test_contextual_sub(spark):
    rows = [("SUB", "me", None, None, None), ("SUB", "new", None, None, None),
            ("SUB", "grp_general", None, None, None), ("SUB", " Me ", None, None, None),
            ("SUB", "newKx7", None, None, None), ("SUB", "fnd", None, None, None),
            ("SUB", "usrAbc", None, None, None), ("SUB", None, None, None, None)]
    assert labels(spark, rows) == ["subscription.me", "topic.create", "subscription.join",
                                   "subscription.me", "subscription.update", "search.query",
                                   "subscription.join", "subscription.update"]


def test_contextual_del_get_set(spark):
    rows = [("DEL", None, None, None, "MSG"), ("DEL", None, None, None, "SUB"),
            ("DEL", None, None, None, " topic "), ("DEL", None, None, None, None),
            ("del", None, None, None, "weird"), ("GET", None, "desc sub", None, None),
            ("GET", None, "cred", None, None), ("GET", None, "cred desc", None, None),
            ("GET", None, None, None, None), ("SET", None, None, "grp1", None),
            ("SET", None, None, "  ", None)]
    assert labels(spark, rows) == ["message.delete", "subscription.leave", "topic.delete",
                                   "message.delete", "unknown.del", "subscription.read",
                                   "credential.read", "topic.read", "topic.read", "topic.update",
                                   "account.update"]


def test_metric_names():
    assert metric_raw_type("message.create") == "PUB"
    assert metric_raw_type("message.edit") == "EDIT"
    assert metric_raw_type("auth.logout") == "LOGOUT"
