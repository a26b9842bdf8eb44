"""Event contracts: one :class:`EventSpec` per topic.

A spec lists the payload fields in order with their JSON kind and stored
type, the business rules, the enrichments added before storage and the
history table that receives accepted events.  The classifier, the sinks
and the publisher are written against specs only, so a new event kind is
added by building another spec (see :func:`custom_spec`), not by changing
the engine.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field kinds on the wire.
STRING = "string"
NULLABLE_STRING = "nullable_string"
OPTIONAL_STRING = "optional_string"   # may be missing or null
INTEGER = "integer"

# Stored types.
TEXT = "string"
DATE = "date"
EPOCH_MS = "timestamp"      # epoch milliseconds stored as a timestamp
INT32 = "int"
INT64 = "bigint"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    stored: str


class FieldValues:
    """Coerced field values of one message, handed to rules and enrichments.

    ``text(name)`` is a string field's value, ``num(name)`` an integer field
    as a double (exact for comparisons with small thresholds) and
    ``exact(name)`` the same integer as a long (null beyond 64 bits).
    """

    def __init__(self, texts: dict[str, Column], nums: dict[str, Column], exacts: dict[str, Column]):
        self._texts, self._nums, self._exacts = texts, nums, exacts
        self.spec = None

    def text(self, name: str) -> Column:
        return self._texts[name]

    def num(self, name: str) -> Column:
        return self._nums[name]

    def exact(self, name: str) -> Column:
        return self._exacts[name]


@dataclass(frozen=True)
class Rule:
    """A business rule: ``fails(values)`` true means the message is rejected with ``message(values)``."""

    fails: Callable[[FieldValues], Column]
    message: Callable[[FieldValues], Column]


@dataclass(frozen=True)
class Enrichment:
    """A derived column stored with the event.

    ``compute`` returns the stored value; ``storable`` (optional) returns
    false when the value does not fit its stored type, which rejects the
    message at the storage stage under this column's name.
    """

    name: str
    stored: str
    compute: Callable[[FieldValues], Column]
    storable: Callable[[FieldValues], Column] | None = None


@dataclass(frozen=True)
class EventSpec:
    kind: str                       # short name: policy, claim, premium
    topic: str                      # topic the events arrive on
    history: str                    # table receiving accepted events
    fields: tuple[Field, ...]
    rules: tuple[Rule, ...] = ()
    enrichments: tuple[Enrichment, ...] = ()
    amount_field: str | None = None  # main money field, for audits
    published_types: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict)

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def stored_columns(self) -> list[str]:
        return self.field_names + [e.name for e in self.enrichments]


def _lit(text: str) -> Callable[[FieldValues], Column]:
    return lambda v: F.lit(text)


def _null_or_empty(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


# The four sales channels a policy may name.
VALID_CHANNELS = ("AGENT", "BANCASSURANCE", "DIRECT", "DIGITAL")

# Published event types per topic.
POLICY_TYPES = ("POLICY_ISSUED", "POLICY_RENEWED", "POLICY_LAPSED", "POLICY_SURRENDERED", "POLICY_CANCELLED")
CLAIM_TYPES = ("CLAIM_SUBMITTED", "CLAIM_REVIEWING", "CLAIM_APPROVED", "CLAIM_REJECTED", "CLAIM_PAID")
PREMIUM_TYPES = ("PREMIUM_DUE", "PREMIUM_PAID", "PREMIUM_OVERDUE", "PREMIUM_GRACE_PERIOD", "LAPSE_WARNING")

# Policy event types that end a policy.
ENDED_TYPES = ("POLICY_LAPSED", "POLICY_SURRENDERED", "POLICY_CANCELLED")

LAPSE_RISK_DAYS = 30


POLICY = EventSpec(
    kind="policy",
    topic="policy_events",
    history="policy_history",
    fields=(
        Field("event_id", STRING, TEXT),
        Field("event_type", STRING, TEXT),
        Field("event_timestamp", INTEGER, EPOCH_MS),
        Field("policy_number", STRING, TEXT),
        Field("customer_id", STRING, TEXT),
        Field("product_code", STRING, TEXT),
        Field("product_name", STRING, TEXT),
        Field("coverage_amount", INTEGER, INT64),
        Field("annual_premium", INTEGER, INT64),
        Field("policy_start_date", STRING, DATE),
        Field("policy_end_date", STRING, DATE),
        Field("agent_id", STRING, TEXT),
        Field("channel", STRING, TEXT),
    ),
    rules=(
        Rule(lambda v: ~v.text("channel").isin(*VALID_CHANNELS),
             lambda v: F.concat(F.lit("unknown channel: "), v.text("channel"))),
        Rule(lambda v: v.num("coverage_amount") <= 0, _lit("coverage_amount must be positive")),
        Rule(lambda v: v.num("annual_premium") <= 0, _lit("annual_premium must be positive")),
    ),
    amount_field="annual_premium",
    published_types=POLICY_TYPES,
)


def _loss_ratio_units(v: FieldValues) -> Column:
    """Loss ratio in ten-thousandths (long); 0 when the claim is not positive.

    Null when the ratio is too large to round (it then fails storage).
    """
    from assura.functions.rounding import round4_binary_half_even
    ratio = F.try_divide(v.num("approved_amount"), v.num("claim_amount"))
    return (
        F.when(v.num("claim_amount") <= 0, F.lit(0).cast("long"))
        .when(F.abs(ratio) < F.lit(1.0e9), round4_binary_half_even(ratio))
    )


def _loss_ratio(v: FieldValues) -> Column:
    units = _loss_ratio_units(v)
    return F.when(F.abs(units) < F.lit(1_000_000),
                  (units.cast("decimal(12,0)") / F.lit(10000)).cast("decimal(6,4)"))


def _loss_ratio_storable(v: FieldValues) -> Column:
    return F.coalesce(F.abs(_loss_ratio_units(v)) < F.lit(1_000_000), F.lit(False))


CLAIM = EventSpec(
    kind="claim",
    topic="claim_events",
    history="claim_history",
    fields=(
        Field("event_id", STRING, TEXT),
        Field("event_type", STRING, TEXT),
        Field("event_timestamp", INTEGER, EPOCH_MS),
        Field("claim_id", STRING, TEXT),
        Field("policy_number", STRING, TEXT),
        Field("customer_id", STRING, TEXT),
        Field("claim_type", STRING, TEXT),
        Field("claim_amount", INTEGER, INT64),
        Field("approved_amount", INTEGER, INT64),
        Field("rejection_reason", NULLABLE_STRING, TEXT),
        Field("days_to_process", INTEGER, INT32),
    ),
    rules=(
        Rule(lambda v: v.num("claim_amount") <= 0, _lit("claim_amount must be positive")),
        Rule(lambda v: (v.text("event_type") == F.lit("CLAIM_APPROVED")) & (v.num("approved_amount") <= 0),
             _lit("approved_amount must be positive for CLAIM_APPROVED")),
        Rule(lambda v: (v.text("event_type") == F.lit("CLAIM_REJECTED")) & _null_or_empty(v.text("rejection_reason")),
             _lit("rejection_reason required for CLAIM_REJECTED")),
    ),
    enrichments=(
        Enrichment("loss_ratio", "decimal(6,4)", _loss_ratio, _loss_ratio_storable),
    ),
    amount_field="claim_amount",
    published_types=CLAIM_TYPES,
)


PREMIUM = EventSpec(
    kind="premium",
    topic="premium_events",
    history="premium_history",
    fields=(
        Field("event_id", STRING, TEXT),
        Field("event_type", STRING, TEXT),
        Field("event_timestamp", INTEGER, EPOCH_MS),
        Field("policy_number", STRING, TEXT),
        Field("customer_id", STRING, TEXT),
        Field("due_date", STRING, DATE),
        Field("payment_date", NULLABLE_STRING, DATE),
        Field("amount", INTEGER, INT64),
        Field("payment_method", STRING, TEXT),
        Field("days_overdue", INTEGER, INT32),
    ),
    rules=(
        Rule(lambda v: v.num("amount") <= 0, _lit("amount must be positive")),
        Rule(lambda v: (v.text("event_type") == F.lit("PREMIUM_PAID")) & _null_or_empty(v.text("payment_date")),
             _lit("payment_date required for PREMIUM_PAID")),
        Rule(lambda v: v.num("days_overdue") < 0, _lit("days_overdue cannot be negative")),
    ),
    enrichments=(
        Enrichment("is_lapse_risk", "boolean", lambda v: v.num("days_overdue") >= LAPSE_RISK_DAYS),
    ),
    amount_field="amount",
    published_types=PREMIUM_TYPES,
)

DEFAULT_SPECS: tuple[EventSpec, ...] = (POLICY, CLAIM, PREMIUM)


def spec_for_topic(topic: str, specs: tuple[EventSpec, ...] = DEFAULT_SPECS) -> EventSpec:
    for s in specs:
        if s.topic == topic:
            return s
    raise KeyError(topic)


def spec_for_kind(kind: str, specs: tuple[EventSpec, ...] = DEFAULT_SPECS) -> EventSpec:
    for s in specs:
        if s.kind == kind:
            return s
    raise KeyError(kind)


def custom_spec(kind: str, topic: str, history: str, fields: list[tuple[str, str, str]],
                rules: list[Rule] | None = None, enrichments: list[Enrichment] | None = None,
                amount_field: str | None = None, published_types: tuple[str, ...] = ()) -> EventSpec:
    """Build a spec for a new event kind from ``(name, kind, stored)`` triples."""
    return EventSpec(kind=kind, topic=topic, history=history,
                     fields=tuple(Field(*f) for f in fields),
                     rules=tuple(rules or ()), enrichments=tuple(enrichments or ()),
                     amount_field=amount_field, published_types=published_types)
