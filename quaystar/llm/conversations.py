"""Chat logs folded into final messages and rendered for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A turn is "<s>role", a line break, the text and "</s>". A control string inside a text gets a backslash
# behind its bracket, and one that has backslashes there gets one more, so escaping can be undone.
CONTROL = r"([<\[])(\\*/?(?:s>|INST\]))"
ESCAPED = r"([<\[])\\(\\*/?(?:s>|INST\]))"
TURN_START, TURN_END = "<s>", "</s>"


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the final messages of event logs.

    ``events`` has conv_id, seq, position (of the message in the conversation), kind, role and
    text. In the order of seq, ``delta`` adds its text to the message, ``edit`` replaces the message by its
    text, ``regenerate`` empties it for the deltas that follow, and ``delete`` removes it unless
    later events write it again. Other kinds change nothing. A null text is empty; events without
    a seq come first; an event that is logged twice under one seq counts once. The role is the
    last one that is not null. An empty log gives no messages.
    """
    known = events.filter(F.col("kind").isin("delta", "edit", "regenerate", "delete"))
    log = F.array_distinct(F.sort_array(F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role"))))
    folded = known.groupBy("conv_id", "position").agg(log.alias("_log"))
    fresh = F.filter(F.transform("_log", lambda e, i: F.when(e["kind"] != "delta", i + 1)), lambda i: i.isNotNull())
    folded = folded.withColumn("_from", F.coalesce(F.array_max(fresh), F.lit(1)))
    folded = folded.withColumn("_live", F.slice("_log", F.col("_from"), F.size("_log")))
    folded = folded.filter((F.element_at("_live", 1)["kind"] != "delete") | (F.size("_live") > 1))
    written = F.filter("_live", lambda e: e["kind"].isin("delta", "edit"))
    roles = F.filter("_log", lambda e: e["role"].isNotNull())
    return folded.select("conv_id", "position", F.get(roles, F.size(roles) - 1)["role"].alias("role"),
                         F.array_join(F.transform(written, lambda e: e["text"]), "").alias("text"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2")


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, formatted): the turns of each conversation in order of position.

    A null role or text is empty, and a line break in a role becomes a space. Repeated messages are
    all kept; those with equal or no position stand in the order of role and text.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("")), "[\r\n]", " ")
    turn = F.concat(F.lit(TURN_START), escaped(role), F.lit("\n"), escaped(F.coalesce("text", F.lit(""))), F.lit(TURN_END))
    turns = F.sort_array(F.collect_list(F.struct("position", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"), turn.alias("turn"))))
    return messages.groupBy("conv_id").agg(F.array_join(F.transform(turns, lambda t: t["turn"]), "").alias("formatted"))


def turns_of(formatted: Column) -> Column:
    """The turns of a rendered conversation: an array of (role, text), unescaped."""
    def parsed(turn: Column) -> Column:
        body = F.substring(turn, len(TURN_START) + 1, 2**31 - 1)
        line = F.locate("\n", body)
        return F.struct(unescaped(F.substring(body, F.lit(1), line - 1)).alias("role"),
                        unescaped(F.substring(body, line + 1, F.length(body))).alias("text"))

    return F.transform(F.filter(F.split(formatted, TURN_END), lambda t: t != ""), parsed)


def training_view(rendered: DataFrame) -> DataFrame:
    """What a trainer sees in rendered conversations, read back from the text alone.

    Columns: conv_id, n_turns, turns_sha256 (over role, line break, text, line break of every turn),
    loss_chars and loss_sha256 (the assistants' texts, which alone count for the loss) and
    formatted_chars.
    """
    read = rendered.withColumn("_turns", turns_of(F.col("formatted")))
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    answers = F.filter("_turns", lambda t: t["role"] == "assistant")
    read = read.withColumn("_loss", F.array_join(F.transform(answers, lambda t: t["text"]), ""))
    return read.select("conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
