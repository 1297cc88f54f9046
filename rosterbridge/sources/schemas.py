"""Source table schemas, declared explicitly so that opening a table triggers no inference job."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

REGISTRAR_TABLES = {
    "identities": """
        pidm bigint, campus_id string, first_name string, mi string, last_name string,
        change_ind string, activity_date timestamp""",
    "status_codes": "code string, incl_sect_enrl string, description string",
    "catalog_versions": "subj_code string, crse_numb string, eff_term string, title string",
    "class_sections": """
        term_code string, crn string, subj_code string, crse_numb string, seq_numb string,
        ssts_code string, ptrm_start_date timestamp_ntz, ptrm_end_date timestamp_ntz""",
    "registrations": """
        pidm bigint, term_code string, crn string, rsts_code string, credit_hr decimal(7,3),
        activity_date timestamp""",
    "teaching_assignments": "pidm bigint, term_code string, crn string, primary_ind string",
}

LMS_TABLES = {
    "lms_terms": """
        id bigint, sis_term_id string, name string, workflow_state string, start_at string,
        end_at string""",
    "lms_courses": """
        id bigint, sis_course_id string, name string, course_code string, account_id bigint,
        enrollment_term_id bigint, workflow_state string, end_at string,
        restrict_enrollments_to_course_dates boolean, syllabus_body string,
        sections array<struct<
            id: bigint, name: string, start_at: string, end_at: string, sis_section_id: string
        >>""",
    "lms_sections": """
        id bigint, course_id bigint, name string, sis_section_id string, start_at string,
        end_at string""",
    "lms_enrollments": """
        id bigint, course_id bigint, course_section_id bigint, user_id bigint, type string,
        enrollment_state string, invitation_accepted boolean, sis_user_id string,
        html_url string, created_at timestamp, updated_at timestamp,
        user struct<name: string, sis_user_id: string, login_id: string>,
        grades struct<current_score: double, current_grade: string>""",
}

EXCHANGE_TABLES = {
    "tracking_rows": """
        kind string, term string, crn string, course_id bigint, section_id bigint,
        sis_course_id string, sis_section_id string, type string, pidm bigint, user_id bigint,
        enrollment_id bigint, url string""",
    "landed_files": """
        file_id bigint, kind string, term_code string, subject string, landed_at timestamp,
        http_status int, body string""",
}

SCHEMAS = REGISTRAR_TABLES | LMS_TABLES | EXCHANGE_TABLES

# The user listing has no source table; it is assembled from landed pages.
USER_FIELDS = (
    "id bigint, name string, sortable_name string, sis_user_id string, login_id string"
)
USERS_SNAPSHOT = f"file_id bigint, entry_no int, {USER_FIELDS}"


def widen_schema(declared: DataType, inferred: DataType | None) -> DataType:
    """Recursively extend the declared type with the fields that exist only in ``inferred``."""
    if isinstance(declared, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(widen_schema(declared.elementType, inferred.elementType))
    if not (isinstance(declared, StructType) and isinstance(inferred, StructType)):
        return declared
    unmatched_fields = {field.name.lower(): field for field in inferred}
    fields = []
    for field in declared:
        match = unmatched_fields.pop(field.name.lower(), None)
        fields.append(
            StructField(
                field.name, widen_schema(field.dataType, match and match.dataType)
            )
        )
    return StructType([*fields, *unmatched_fields.values()])
