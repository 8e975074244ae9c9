"""The university and library graph: node labels, edge types and a DataFrame-backed view."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

# Property columns by node label. ``node_id`` is unique across all labels.
PROPERTIES = {
    "student": ("first_name", "last_name", "study_year", "carried_avg"),
    "lecturer": ("first_name", "last_name", "title"),
    "author": ("first_name", "last_name"),
    "course": ("name", "ects"),
    "class_group": ("group_kind", "semester"),
    "exam": ("exam_date", "room"),
    "grade": ("grade_value",),
    "book": ("title", "pub_year", "copies"),
    "publication": ("title", "pub_year"),
    "faculty": ("name",),
    "programme": ("name",),
    "library": ("name", "address"),
    "publisher": ("name",),
}
LABELS = tuple(PROPERTIES)

# The grading scale; anything below the pass mark is a fail.
GRADES = (2.0, 3.0, 3.5, 4.0, 4.5, 5.0)
PASS_MARK = 3.0


class EndpointLabels(NamedTuple):
    """The source and destination node labels of an edge type."""

    src: str
    dst: str


STORED_EDGE_TYPES = {
    "belongs_to": EndpointLabels("programme", "faculty"),
    "studies": EndpointLabels("student", "programme"),
    "teaches": EndpointLabels("lecturer", "course"),
    "group_of": EndpointLabels("class_group", "course"),
    "attends": EndpointLabels("student", "class_group"),
    "exam_of": EndpointLabels("exam", "course"),
    "for_exam": EndpointLabels("grade", "exam"),
    "earned": EndpointLabels("student", "grade"),
    "wrote": EndpointLabels("author", "book"),
    "published": EndpointLabels("publisher", "book"),
    "held_at": EndpointLabels("book", "library"),
    "borrowed": EndpointLabels("student", "book"),
    "recommended_for": EndpointLabels("book", "course"),
}
DERIVED_EDGE_TYPES = {
    "is_author": EndpointLabels("lecturer", "author"),
    "classmate": EndpointLabels("student", "student"),
}
EDGE_TYPES = STORED_EDGE_TYPES | DERIVED_EDGE_TYPES

EDGE_SCHEMA = (
    StructType()
    .add("src", LongType())
    .add("dst", LongType())
    .add("rel_type", StringType())
)
EDGE_FEED_SCHEMA = StructType(list(EDGE_SCHEMA)).add("seen_at", TimestampType())


@dataclass(frozen=True)
class Graph:
    """A property graph backed by DataFrames.

    Attributes:
        nodes: one DataFrame per label, with ``node_id`` and the label's properties.
        labels: ``node_id`` and ``label`` of every node, for queries across all labels.
        all_edges: ``src``, ``dst`` and ``rel_type``. Both endpoints exist and have the labels the
            edge type requires. A duplicate row is a parallel edge, such as a second loan.
    """

    nodes: Mapping[str, DataFrame]
    labels: DataFrame
    all_edges: DataFrame

    @property
    def is_enriched(self) -> bool:
        """Whether the graph includes derived data: ``avg_grade``, author links and classmates."""
        return "avg_grade" in self.nodes["student"].columns

    def find(self, label: str, **properties: object) -> DataFrame:
        """Return a label's nodes whose properties equal the given values. Nulls never match."""
        matches = self.nodes[label]
        for name, value in properties.items():
            matches = matches.filter(F.col(name) == F.lit(value))
        return matches

    def edges(self, rel_type: str, reverse: bool = False) -> DataFrame:
        """Return ``src`` and ``dst`` for the edges of one type, optionally reversed."""
        if rel_type not in EDGE_TYPES:
            raise KeyError(f"unknown edge type {rel_type!r}")
        endpoints = ("dst AS src", "src AS dst") if reverse else ("src", "dst")
        return self.all_edges.filter(F.col("rel_type") == rel_type).selectExpr(
            *endpoints
        )

    def hop(self, rel_type: str) -> DataFrame:
        """Return edges between two different labels, with endpoint columns named ``<label>_id``.

        A path is then a chain of joins: ``hop("attends").join(hop("group_of"), "class_group_id")``.
        """
        return self.edges(rel_type).toDF(
            *(f"{label}_id" for label in EDGE_TYPES[rel_type])
        )

    def properties(self, label: str, *names: str) -> DataFrame:
        """Select ``<label>_id`` and the given node properties, for joining onto a path."""
        return self.nodes[label].selectExpr(f"node_id AS {label}_id", *names)
