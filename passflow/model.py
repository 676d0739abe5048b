"""Table declarations of the workflow model.

Each stored table has a fixed schema, a primary key (its first column), columns
declared NOT NULL, character limits, unique columns and foreign keys. Spark's
Parquet tables enforce none of these, so the checks in
:mod:`passflow.operators.checks` read them from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampType()


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    not_null: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def schema(self) -> T.StructType:
        # Read schemas stay nullable: the checks must be able to see nulls.
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]


USER_ROLE = TableSpec(
    "user_role",
    (("role_id", L), ("role_name", S)),
    not_null=("role_id", "role_name"),
    lengths={"role_name": 50},
    unique=("role_id", "role_name"),
)

PASS_TYPE = TableSpec(
    "pass_type",
    (("pass_type_id", L), ("pass_type_name", S)),
    not_null=("pass_type_id", "pass_type_name"),
    lengths={"pass_type_name": 50},
    unique=("pass_type_id", "pass_type_name"),
)

STATUS = TableSpec(
    "status",
    (("status_id", L), ("status_code", S), ("status_name", S)),
    not_null=("status_id", "status_code", "status_name"),
    lengths={"status_code": 30, "status_name": 100},
    unique=("status_id", "status_code", "status_name"),
)

TRANSITION_RULE = TableSpec(
    "transition_rule",
    (("rule_id", L), ("from_status_id", L), ("to_status_id", L), ("role_id", L)),
    not_null=("rule_id", "to_status_id", "role_id"),
    unique=("rule_id",),
)

APP_USER = TableSpec(
    "app_user",
    (
        ("user_id", L),
        ("full_name", S),
        ("email", S),
        ("role_id", L),
        ("is_active", B),
        ("created_at", TS),
    ),
    not_null=("user_id", "full_name", "email", "role_id", "is_active", "created_at"),
    lengths={"full_name": 150, "email": 255},
    unique=("user_id", "email"),
    foreign_keys=(ForeignKey("role_id", "user_role", "role_id"),),
)

PASS_REQUEST = TableSpec(
    "pass_request",
    (
        ("request_id", L),
        ("request_number", S),
        ("pass_type_id", L),
        ("initiator_id", L),
        ("current_status_id", L),
        ("visitor_full_name", S),
        ("visitor_document", S),
        ("visit_date", D),
        ("comment", S),
        ("rejection_reason", S),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    not_null=(
        "request_id",
        "request_number",
        "pass_type_id",
        "initiator_id",
        "current_status_id",
        "visitor_full_name",
        "visit_date",
        "created_at",
        "updated_at",
    ),
    lengths={"request_number": 30, "visitor_full_name": 150, "visitor_document": 100},
    unique=("request_id", "request_number"),
    foreign_keys=(
        ForeignKey("pass_type_id", "pass_type", "pass_type_id"),
        ForeignKey("initiator_id", "app_user", "user_id"),
        ForeignKey("current_status_id", "status", "status_id"),
    ),
)

REQUEST_STATUS_HISTORY = TableSpec(
    "request_status_history",
    (
        ("history_id", L),
        ("request_id", L),
        ("from_status_id", L),
        ("to_status_id", L),
        ("changed_by_user_id", L),
        ("comment", S),
        ("changed_at", TS),
    ),
    not_null=("history_id", "request_id", "to_status_id", "changed_by_user_id", "changed_at"),
    unique=("history_id",),
    foreign_keys=(
        ForeignKey("request_id", "pass_request", "request_id"),
        ForeignKey("from_status_id", "status", "status_id"),
        ForeignKey("to_status_id", "status", "status_id"),
        ForeignKey("changed_by_user_id", "app_user", "user_id"),
    ),
)

# Intake batches arrive by natural keys; batch_seq orders them and rows equal
# in batch_seq are copies of one delivery.
USER_INTAKE = TableSpec(
    "user_intake",
    (("batch_seq", L), ("received_at", TS), ("full_name", S), ("email", S), ("role_name", S)),
)

REQUEST_INTAKE = TableSpec(
    "request_intake",
    (
        ("batch_seq", L),
        ("received_at", TS),
        ("request_number", S),
        ("pass_type_name", S),
        ("initiator_email", S),
        ("status_code", S),
        ("visitor_full_name", S),
        ("visitor_document", S),
        ("visit_date", D),
        ("comment", S),
        ("rejection_reason", S),
        ("created_at", TS),
        ("updated_at", TS),
    ),
)

HISTORY_INTAKE = TableSpec(
    "history_intake",
    (
        ("batch_seq", L),
        ("received_at", TS),
        ("request_number", S),
        ("from_status_code", S),
        ("to_status_code", S),
        ("actor_email", S),
        ("comment", S),
        ("changed_at", TS),
    ),
)

STATUS_COMMAND = TableSpec(
    "status_command",
    (
        ("batch_seq", L),
        ("issued_at", TS),
        ("request_number", S),
        ("to_status_code", S),
        ("actor_email", S),
        ("comment", S),
        ("rejection_reason", S),
    ),
)

REQUEST_EDIT = TableSpec(
    "request_edit",
    (
        ("batch_seq", L),
        ("edited_at", TS),
        ("request_id", L),
        ("visitor_full_name", S),
        ("visitor_document", S),
        ("visit_date", D),
        ("comment", S),
    ),
)

INFORMAL_REQUEST = TableSpec(
    "informal_request",
    (
        ("informal_id", L),
        ("received_at", TS),
        ("channel", S),
        ("visitor_full_name", S),
        ("visitor_document", S),
        ("visit_date", D),
    ),
)

STORED = (USER_ROLE, PASS_TYPE, STATUS, APP_USER, PASS_REQUEST, REQUEST_STATUS_HISTORY)
DICTIONARIES = (USER_ROLE, PASS_TYPE, STATUS, TRANSITION_RULE)
INTAKES = (USER_INTAKE, REQUEST_INTAKE, HISTORY_INTAKE, STATUS_COMMAND, REQUEST_EDIT, INFORMAL_REQUEST)
SPECS = {s.name: s for s in STORED + (TRANSITION_RULE,) + INTAKES}

# Seed rows of the dictionaries: the four roles, three pass types and six
# statuses of the workflow, with their fixed ids.
SEED_ROLES = [(1, "Initiator"), (2, "Approver"), (3, "Security"), (4, "Administrator")]
SEED_PASS_TYPES = [(1, "Employee"), (2, "Visitor"), (3, "Temporary")]
SEED_STATUSES = [
    (1, "CREATED", "Created"),
    (2, "IN_REVIEW", "In Review"),
    (3, "APPROVED", "Approved"),
    (4, "REJECTED", "Rejected"),
    (5, "COMPLETED", "Completed"),
    (6, "CANCELLED", "Cancelled"),
]
