"""Jobs over ``people`` (versions of persons by identity card) and
``students`` (enrolments).

Card numbers match exactly: case, spaces and 'x' versus 'X' matter, and a
null card matches nothing.  A card's name is the one on its highest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators import join as J
from evenkeel.operators.aggregate import last_value_by_key
from evenkeel.operators.records import dedup_records
from evenkeel.session import input_tag, job_dir
from evenkeel.sources.sink import write_table
from evenkeel.sources.tables import read_table


def people(spark: SparkSession, folder: str) -> DataFrame:
    """The people table as stored."""
    return read_table(spark, folder, "people")


def students(spark: SparkSession, folder: str) -> DataFrame:
    """The students table as stored."""
    return read_table(spark, folder, "students")


def latest_people(persons: DataFrame) -> DataFrame:
    """id_card, name, version, updated_at of each card's highest version."""
    return last_value_by_key(persons, "id_card", "version", ["name", "updated_at"]).select(
        "id_card", "name", "version", "updated_at"
    )


def people_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The current record of every identity card."""
    return latest_people(people(spark, folder))


def student_names_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every enrolment with its card's current name (null when unknown)."""
    persons = people(spark, folder)
    names = latest_people(persons).select("id_card", "name")
    out = J.broadcast_join(students(spark, folder), names, "id_card", "left", size_of=persons.select("id_card", "name"))
    return out.select("id_card", "school", "student_no", "name")


def school_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct student numbers per exact school string.

    Counting first per (school, student_no) spreads the largest school over
    many tasks before the per-school totals.
    """
    per_student = students(spark, folder).groupBy("school", "student_no").agg(
        F.count(F.lit(1)).alias("__rows")
    )
    return per_student.groupBy("school").agg(
        F.sum("__rows").cast("bigint").alias("n_rows"), F.count("student_no").alias("n_students")
    )


def students_without_person(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolments (one per student number) whose card matches no person."""
    persons = people(spark, folder).select("id_card")
    unknown = J.broadcast_join(students(spark, folder), persons.distinct(), "id_card", "left_anti", size_of=persons)
    return dedup_records(unknown, "student_no").select("student_no", "id_card", "school")


def school_roster_job(enrolments: DataFrame, persons: DataFrame, out_root: str) -> DataFrame:
    """Card, current name and school of every enrolment whose card is known.

    The people side is reduced to one name per card and sent whole to every
    task; the roster table is written and returned.
    """
    names = latest_people(persons).select("id_card", "name")
    out = J.broadcast_join(enrolments, names, "id_card", "inner", size_of=persons.select("id_card", "name"))
    return write_table(out.select("id_card", "name", "school"), f"{out_root}/result")


def school_roster(spark: SparkSession, folder: str) -> DataFrame:
    return school_roster_job(
        students(spark, folder), people(spark, folder), job_dir(spark, input_tag(folder), "school_roster")
    )
