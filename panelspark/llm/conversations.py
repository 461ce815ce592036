"""Chat formatting that is read back and compared before it counts as right.

A conversation becomes one text. Every turn is

    <s>[INST] (user) or <<SYS>> (system) or [ROLE]name[/ROLE] (any other role) or nothing (assistant)
    the text
    </s>

with the marks on lines of their own. The texts are first put in as they are
and the result is parsed again. The parser takes no text that has a mark of its
own. Where the turns read differ from the source, every mark inside a text or a role gets a backslash before it, and one more
if it had some. Reading takes one away, so all texts come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

MARKS = r"(</?s>|\[/?INST\]|<</?SYS>>|\[/?ROLE\])"
HEADS = {"user": "<s>[INST]\n", "system": "<s><<SYS>>\n", "assistant": "<s>\n"}
END = "\n</s>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\*)" + MARKS, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\*)" + MARKS, "$1$2")


def render_turn(role: Column, text: Column) -> Column:
    """One turn between its marks."""
    head = F.concat(F.lit("<s>[ROLE]"), role, F.lit("[/ROLE]\n"))
    for name, mark in HEADS.items():
        head = F.when(role == name, F.lit(mark)).otherwise(head)
    return F.concat(head, text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, each text and role still escaped."""
    def turn(part: Column) -> Column:
        start = F.instr(part, "\n")
        head, text = F.substring(part, F.lit(1), start), F.substring(part, start + 1, F.length(part))
        role = F.regexp_extract(head, r"(?s)^<s>\[ROLE\](.*)\[/ROLE\]\n$", 1)
        for name, mark in HEADS.items():
            role = F.when(head == mark, F.lit(name)).otherwise(role)
        return F.struct(role.alias("role"), text.alias("text"))

    parts = F.split(formatted, "\n</s>\n")
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: its formatted text, the turns read back from it, and the loss spans.

    ``formatted`` is the text to train on. ``turns`` are the roles and texts
    that its parser reads. ``escaped`` tells whether marks inside the texts had
    to be escaped. ``loss`` lists where the assistants' texts stand in
    ``formatted`` (start and end in characters, end exclusive).

    Turns are ordered by ``turn``, nulls first, then by role and text; repeated
    rows stay. A null role or text counts as empty, and line breaks in a role
    as spaces. Rows with a null conversation form one conversation.
    """
    said = turns.select(
        F.col(conversation).alias(conversation), F.col(turn).alias("turn"),
        F.regexp_replace(F.coalesce(F.col(role).cast("string"), F.lit("")), "[\\r\\n]", " ").alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    told = said.groupBy(conversation).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("said")) \
        .withColumn("source", F.transform("said", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))))
    plain = F.array_join(F.transform("source", lambda t: render_turn(t.role, t.text)), "")
    safe = F.array_join(F.transform("source", lambda t: render_turn(escape(t.role), escape(t.text))), "")
    bare = r"(?<!\\)" + MARKS
    read = F.transform(parse(F.col("formatted")), lambda t: F.struct(
        F.when(~t.role.rlike(bare), unescape(t.role)).alias("role"),
        F.when(~t.text.rlike(bare), unescape(t.text)).alias("text")))
    return told.withColumn("formatted", plain) \
        .withColumn("escaped", ~F.coalesce(read == F.col("source"), F.lit(False))) \
        .withColumn("formatted", F.when(F.col("escaped"), safe).otherwise(F.col("formatted"))) \
        .withColumn("turns", read) \
        .withColumn("loss", loss_spans(F.col("formatted"))) \
        .select(conversation, "formatted", "turns", "escaped", "loss")


def loss_spans(formatted: Column) -> Column:
    """Where the assistants' texts stand in a formatted conversation."""
    nowhere = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    parts = F.split(formatted, "\n</s>\n")
    head = HEADS["assistant"]

    def step(state: Column, part: Column) -> Column:
        end = state.at + F.length(part)
        span = F.struct((state.at + len(head)).alias("start"), end.alias("end"))
        return F.struct((end + len(END)).alias("at"), F.when(
            part.startswith(head), F.concat(state.spans, F.array(span))).otherwise(state.spans).alias("spans"))

    return F.aggregate(F.slice(parts, F.lit(1), F.size(parts) - 1), nowhere, step, lambda s: s.spans)


def under_loss(formatted: Column, loss: Column) -> Column:
    """The unescaped text under the loss spans, nothing between."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s.start + 1, s.end - s.start))), "")
