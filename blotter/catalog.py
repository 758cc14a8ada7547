"""Table, column and key metadata that drives loading, cleaning and checks.

The catalog is plain data: every job looks up column types, declared text
lengths, not-null columns, primary keys and foreign keys here instead of
hard-coding them, so the same operators serve any parent-child schema.
``EXTRACT`` describes the eleven tables of an incident extract as agencies
export them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    type: str  # Spark DDL spelling: bigint, int, smallint, string, timestamp_ntz ...
    nullable: bool = True
    length: int | None = None  # declared text length
    fixed: bool = False  # CHAR(n) (padded) rather than VARCHAR(n)
    comment: str | None = None

    @property
    def spark_type(self) -> T.DataType:
        return T._parse_datatype_string(self.type)


@dataclass(frozen=True)
class ForeignKey:
    child: str
    child_column: str
    parent: str
    parent_column: str
    cascade: bool  # ON DELETE CASCADE; otherwise the parent row may not be deleted


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    # Ordered (literal, replacement) rules that turn raw header names into
    # the declared column names.
    header_rules: tuple[tuple[str, str], ...] = ()
    # Declared defaults of columns a file may lack; None is SQL NULL.
    defaults: dict = field(default_factory=dict)
    lookup: bool = False  # a code list that is reloaded with every extract
    # (column, codes, replacement): whole-value recodes applied before typing.
    recodes: tuple[tuple[str, tuple[str, ...], str], ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def sized(self) -> list[Column]:
        return [c for c in self.columns if c.length is not None]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(c.name, c.spark_type, c.nullable,
                          {"comment": c.comment} if c.comment else {})
            for c in self.columns
        ])


@dataclass(frozen=True)
class Catalog:
    tables: tuple[Table, ...]
    foreign_keys: tuple[ForeignKey, ...]

    def __getitem__(self, name: str) -> Table:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(name)

    @property
    def names(self) -> list[str]:
        return [t.name for t in self.tables]

    def children_of(self, parent: str) -> list[ForeignKey]:
        return [fk for fk in self.foreign_keys if fk.parent == parent]

    def parents_of(self, child: str) -> list[ForeignKey]:
        return [fk for fk in self.foreign_keys if fk.child == child]

    def level_order(self) -> list[str]:
        """Table names with every parent before its children."""
        done: list[str] = []
        pending = list(self.names)
        while pending:
            ready = [t for t in pending
                     if all(fk.parent in done or fk.parent == t for fk in self.parents_of(t))]
            if not ready:
                raise ValueError("foreign keys form a cycle")
            done.extend(ready)
            pending = [t for t in pending if t not in ready]
        return done


def _c(name, type_, nullable=True, length=None, fixed=False, comment=None):
    return Column(name, type_, nullable, length, fixed, comment)


def _char(name, n, nullable=True):
    return Column(name, "string", nullable, n, True)


def _varchar(name, n, nullable=True):
    return Column(name, "string", nullable, n, False)


# Header repairs: per table, ordered, case-sensitive literal replacements
# inside raw column names, turning export spellings into declared names.
# Only the victim rule matches a header of this extract; the others are kept
# for extracts that carry those tables or spellings.
HEADER_RULES: dict[str, tuple[tuple[str, str], ...]] = {
    "agencies": (("officer+male_civilian", "total"), ("officer+female_civilian", "total")),
    "bias_list": (("_category", "_name"),),
    "circumstances": (("circumstance_", "circumstances_"),),
    "justifiable_force": (("fore_", "force_"),),
    "victim": (("age_code_range_high", "age_range_high_num"),),
}

# Victim age codes (baby, newborn, neonate, not specified) that the loader
# turns into age 0 before typing.
VICTIM_AGE_CODES = ("BB", "NB", "NN", "NS")

AGENCIES = Table("agencies", (
    _c("yearly_agency_id", "bigint"),
    _c("agency_id", "bigint", nullable=False),
    _c("data_year", "int"),
    _varchar("ori", 25),
    _varchar("legacy_ori", 25),
    _varchar("pub_agency_name", 100),
    _varchar("pub_agency_unit", 100),
    _varchar("agency_type_name", 100),
    _c("state_id", "bigint"),
    _varchar("state_abbr", 2),
    _varchar("state_name", 100),
    _varchar("county_name", 100),
    _c("population", "bigint"),
    _c("male_officer", "bigint"),
    _c("male_civilian", "bigint"),
    _c("male_total", "bigint"),
    _c("female_officer", "bigint"),
    _c("female_civilian", "bigint"),
    _c("female_total", "bigint"),
    _c("officer_rate", "decimal(38,18)"),
    _c("report_start_date", "date"),
    _varchar("dormant_flag", 1),
    _varchar("publishable_flag", 1),
), ("agency_id",), HEADER_RULES["agencies"])

REPORT_MONTH = Table("report_month", (
    _c("data_year", "int"),
    _c("month_id", "bigint", nullable=False),
    _c("agency_id", "bigint", nullable=False),
    _c("month_num", "smallint", nullable=False),
    _c("inc_data_year", "int"),
    _varchar("reported_status", 10),
    _c("report_date", "timestamp_ntz"),
    _char("update_flag", 1),
    _char("orig_format", 1, nullable=False),
    _varchar("data_home", 10),
    _varchar("ddocname", 50),
    _c("did", "bigint", nullable=False),
    _c("month_pub_status", "int"),
), ("did",), defaults={"update_flag": None, "orig_format": None})

OFFENSE_TYPE = Table("offense_type", (
    _varchar("offense_code", 5, nullable=False),
    _varchar("offense_name", 100),
    _varchar("crime_against", 100),
    _char("ct_flag", 1),
    _char("hc_flag", 1),
    _varchar("hc_code", 5),
    _varchar("offense_category_name", 100),
    _char("offense_group", 5),
), ("offense_code",), lookup=True)

WEAPON_TYPE = Table("weapon_type", (
    _c("weapon_id", "bigint", nullable=False),
    _varchar("weapon_code", 3),
    _varchar("weapon_name", 100),
    _char("shr_flag", 1),
), ("weapon_id",), lookup=True)

INCIDENT = Table("incident", (
    _c("data_year", "int"),
    _c("agency_id", "bigint", nullable=False),
    _c("incident_id", "bigint", nullable=False),
    _c("month_id", "bigint", nullable=False),
    _char("cargo_theft_flag", 1),
    _c("submission_date", "timestamp_ntz"),
    _c("incident_date", "timestamp_ntz"),
    _char("report_date_flag", 1),
    _c("incident_hour", "smallint"),
    _c("cleared_except_id", "bigint", nullable=False),
    _c("cleared_except_date", "timestamp_ntz"),
    _varchar("incident_status", 100),
    _char("data_home", 1),
    _char("orig_format", 1),
    _c("did", "bigint", comment="report month the incident belongs to"),
), ("incident_id",))

OFFENSE = Table("offense", (
    _c("data_year", "int"),
    _c("offense_id", "bigint", nullable=False),
    _c("incident_id", "bigint", nullable=False),
    _varchar("offense_code", 5, nullable=False),
    _char("attempt_complete_flag", 1),
    _c("location_id", "bigint", nullable=False),
    _c("num_premises_entered", "smallint"),
    _char("method_entry_code", 1),
), ("offense_id",))

OFFENDER = Table("offender", (
    _c("data_year", "int"),
    _c("offender_id", "bigint", nullable=False),
    _c("incident_id", "bigint", nullable=False),
    _c("offender_seq_num", "smallint"),
    _c("age_id", "bigint"),
    _char("age_num", 3),
    _char("sex_code", 1),
    _c("race_id", "bigint"),
    _c("ethnicity_id", "bigint"),
    _c("age_range_low_num", "smallint"),
    _c("age_range_high_num", "smallint"),
), ("offender_id",))

VICTIM = Table("victim", (
    _c("data_year", "int"),
    _c("victim_id", "bigint", nullable=False),
    _c("incident_id", "bigint", nullable=False),
    _c("victim_seq_num", "smallint"),
    _c("victim_type_id", "bigint", nullable=False),
    _c("assignment_type_id", "bigint"),
    _c("activity_type_id", "bigint"),
    _c("outside_agency_id", "bigint"),
    _c("age_id", "bigint"),
    _c("age_num", "smallint"),
    _char("sex_code", 1),
    _c("race_id", "bigint"),
    _c("ethnicity_id", "bigint"),
    _char("resident_status_code", 1),
    _c("age_range_low_num", "smallint"),
    _c("age_range_high_num", "smallint"),
), ("victim_id",), HEADER_RULES["victim"], recodes=(("age_num", VICTIM_AGE_CODES, "0"),))

WEAPON = Table("weapon", (
    _c("data_year", "int"),
    _c("weapon_id", "bigint", nullable=False),
    _c("offense_id", "bigint", nullable=False),
    _c("weapon_row_id", "bigint"),
), ("weapon_id", "offense_id"))

VICTIM_OFFENSE = Table("victim_offense", (
    _c("data_year", "int"),
    _c("victim_id", "bigint", nullable=False),
    _c("offense_id", "bigint", nullable=False),
), ("victim_id", "offense_id"))

VICTIM_OFFENDER_REL = Table("victim_offender_rel", (
    _c("data_year", "int"),
    _c("victim_id", "bigint", nullable=False),
    _c("offender_id", "bigint", nullable=False),
    _c("relationship_id", "bigint", nullable=False),
    _c("victim_offender_id", "bigint"),
), ("victim_id", "offender_id"))


def _fk(child, col, parent, pcol, cascade):
    return ForeignKey(child, col, parent, pcol, cascade)


EXTRACT = Catalog(
    tables=(AGENCIES, REPORT_MONTH, OFFENSE_TYPE, WEAPON_TYPE, INCIDENT, OFFENSE,
            OFFENDER, VICTIM, WEAPON, VICTIM_OFFENSE, VICTIM_OFFENDER_REL),
    foreign_keys=(
        _fk("incident", "agency_id", "agencies", "agency_id", False),
        _fk("report_month", "agency_id", "agencies", "agency_id", False),
        _fk("incident", "did", "report_month", "did", True),
        _fk("offense", "incident_id", "incident", "incident_id", True),
        _fk("offender", "incident_id", "incident", "incident_id", True),
        _fk("victim", "incident_id", "incident", "incident_id", True),
        _fk("offense", "offense_code", "offense_type", "offense_code", False),
        _fk("weapon", "offense_id", "offense", "offense_id", True),
        _fk("victim_offense", "offense_id", "offense", "offense_id", True),
        _fk("weapon", "weapon_id", "weapon_type", "weapon_id", False),
        _fk("victim_offense", "victim_id", "victim", "victim_id", True),
        _fk("victim_offender_rel", "victim_id", "victim", "victim_id", True),
        _fk("victim_offender_rel", "offender_id", "offender", "offender_id", True),
    ),
)

# Property, arrests and injuries, which a CSV extract carries besides.
PROP_DESC_TYPE = Table("prop_desc_type", (
    _c("prop_desc_id", "bigint"),
    _char("prop_desc_code", 2),
    _varchar("prop_desc_name", 100),
), ("prop_desc_id",), lookup=True)

PROPERTY = Table("property", (
    _c("data_year", "int"),
    _c("property_id", "bigint"),
    _c("incident_id", "bigint"),
    _c("prop_loss_id", "bigint"),
    _c("stolen_count", "smallint"),
    _c("recovered_count", "smallint"),
), ("property_id",))

PROPERTY_DESC = Table("property_desc", (
    _c("data_year", "int"),
    _c("property_id", "bigint"),
    _c("prop_desc_id", "bigint"),
    _c("property_value", "bigint"),
    _c("date_recovered", "timestamp_ntz"),
    _c("property_desc_row_id", "bigint"),
), ("property_id", "prop_desc_id"))

ARRESTEE = Table("arrestee", (
    _c("data_year", "int"),
    _c("arrestee_id", "bigint"),
    _c("incident_id", "bigint"),
    _c("arrestee_seq_num", "bigint"),
    _c("arrest_date", "timestamp_ntz"),
    _c("arrest_type_id", "bigint"),
    _char("multiple_indicator", 1),
    _varchar("offense_code", 5),
    _c("age_id", "bigint"),
    _c("age_num", "smallint"),
    _char("sex_code", 1),
    _c("race_id", "bigint"),
    _c("ethnicity_id", "bigint"),
    _char("resident_code", 1),
    _char("under_18_disposition_code", 1),
    _char("clearance_ind", 1),
    _c("age_range_low_num", "smallint"),
    _c("age_range_high_num", "smallint"),
), ("arrestee_id",))

VICTIM_INJURY = Table("victim_injury", (
    _c("data_year", "int"),
    _c("victim_id", "bigint"),
    _c("injury_id", "bigint"),
), ("victim_id", "injury_id"))

CSV_EXTRACT = Catalog(
    tables=(*EXTRACT.tables, PROP_DESC_TYPE, PROPERTY, PROPERTY_DESC, ARRESTEE, VICTIM_INJURY),
    foreign_keys=EXTRACT.foreign_keys,
)

# Tables that hang below an incident (facts and bridges, not lookups or agencies).
INCIDENT_LEVEL = ("report_month", "incident", "offense", "offender", "victim", "weapon",
                  "victim_offense", "victim_offender_rel")
