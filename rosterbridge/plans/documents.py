"""Build nested report documents for unpublished courses.

Each term's document is paginated by a fixed course count, with the same header on every page. A
typical term fits on one page, and pagination keeps rows small enough for a task at any term size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    inline,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rosterbridge.functions.columns import fill_null
from rosterbridge.operators.joins import lookup
from rosterbridge.operators.ranking import number_rows
from rosterbridge.plans import briefing

COURSES_PER_PAGE = 5_000


def _page_number(row_number_col: str, page_size: int) -> Column:
    return ceil(col(row_number_col) / page_size)


def build_briefing_pages(
    unpublished: DataFrame, generated_at: datetime, page_size: int = COURSES_PER_PAGE
) -> DataFrame:
    """Build each term's briefing pages with totals, courses by department and critical items.

    A department's ``course_count`` and an item's ``item_no`` are computed per term, not per page.
    """
    courses = number_rows(
        unpublished, ["term_code"], ["id"], "course_no", "total_courses"
    )
    item = struct(
        col("id").alias("course_id"),
        col("name").alias("course_name"),
        size("starting").alias("matching_sections"),
        col("starting.name").alias("section_names"),
    )

    def add_item_number(critical_item: Column, index: Column) -> Column:
        item_no = col("items_before") + index + 1
        in_summary = item_no <= briefing.MAX_SUMMARY_ITEMS
        return critical_item.withField("item_no", item_no).withField(
            "in_summary", in_summary
        )

    courses = courses.withColumn("page", _page_number("course_no", page_size))
    course_counts = courses.groupBy("term_code", "department").agg(
        count("*").alias("course_count")
    )
    running_total = F.sum("critical").over(
        Window.partitionBy("term_code").orderBy("page")
    )
    offsets = (
        courses.groupBy("term_code", "page")
        .agg(count_if(briefing.is_critical()).alias("critical"))
        .withColumn("items_before", running_total - col("critical"))
    )
    department_pages = courses.groupBy("term_code", "page", "department").agg(
        sort_array(collect_list(briefing.course_summary())).alias("courses"),
        collect_list(when(briefing.is_critical(), item)).alias("items"),
    )
    department_entry = struct("department", struct("course_count", "courses"))
    pages = (
        lookup(department_pages, course_counts, ["term_code", "department"])
        .groupBy("term_code", "page")
        .agg(
            sort_array(collect_list(department_entry)).alias("departments"),
            sort_array(flatten(collect_list("items"))).alias("critical_items"),
        )
    )
    pages = pages.join(offsets, ["term_code", "page"])
    return lookup(
        pages, briefing.compute_term_totals(unpublished), ["term_code"]
    ).select(
        "term_code",
        lit(generated_at).alias("generated_at"),
        "target_date",
        "page",
        _page_number("unpublished_courses", page_size).alias("pages"),
        struct("unpublished_courses", "matching_courses", "matching_sections").alias(
            "summary"
        ),
        map_from_entries("departments").alias("courses_by_department"),
        transform("critical_items", add_item_number).alias("critical_items"),
    )


def build_report_pages(
    unpublished: DataFrame, generated_at: datetime, page_size: int = COURSES_PER_PAGE
) -> DataFrame:
    """Build each term's pages of critical courses, sorted by name, with their starting sections.

    A term whose unpublished courses all start on other days gets a report with no courses.
    """
    critical_courses = unpublished.filter(briefing.is_critical())
    order_by = [fill_null("name", ""), "id"]
    numbered = number_rows(
        critical_courses, ["term_code"], order_by, "course_no", "total_courses"
    )
    course = struct(
        "course_no",
        "id",
        "name",
        "course_code",
        "account_id",
        "workflow_state",
        "sis_course_id",
        col("starting").alias("sections"),
    )
    pages = numbered.groupBy(
        "term_code",
        "total_courses",
        _page_number("course_no", page_size).alias("page"),
        _page_number("total_courses", page_size).alias("pages"),
    ).agg(sort_array(collect_list(course)).alias("courses"))
    term_totals = briefing.compute_term_totals(unpublished)
    empty_pages = term_totals.filter(col("matching_courses") == 0).withColumns(
        {"total_courses": lit(0), "page": lit(1), "pages": lit(1), "courses": array()}
    )
    return (
        lookup(pages, term_totals, ["term_code"])
        .unionByName(empty_pages)
        .select(
            "term_code",
            lit(generated_at).alias("generated_at"),
            "target_date",
            "page",
            "pages",
            "total_courses",
            "courses",
        )
    )


def flatten_report_pages(pages: DataFrame) -> DataFrame:
    """Flatten detailed report pages to one row per starting section."""
    return (
        pages.select("term_code", inline("courses"))
        .select("*", posexplode("sections").alias("place", "section"))
        .select(
            "term_code",
            "course_no",
            (col("place") + 1).alias("section_no"),
            col("id").alias("course_id"),
            col("name").alias("course_name"),
            "course_code",
            "account_id",
            "workflow_state",
            "sis_course_id",
            col("section.id").alias("section_id"),
            col("section.name").alias("section_name"),
            "section.start_at",
            "section.end_at",
            "section.sis_section_id",
        )
    )
