"""Declared schemas of the platform tables.

Scans use these instead of inferring a schema from Parquet footers, which on a large
table means listing and opening many files before planning even starts.  Columns a
dataset lacks read as null; extra columns in a dataset are ignored.
"""

SCHEMAS = {
    "locations": (
        "id STRING, "
        "code STRING, "
        "name STRING, "
        "parentid STRING, "
        "type STRING"
    ),
    "organisations": (
        "id STRING, "
        "orgname STRING, "
        "channel STRING, "
        "slug STRING, "
        "rootorgid STRING, "
        "externalid STRING, "
        "status INT, "
        "istenant BOOLEAN, "
        "isrootorg BOOLEAN, "
        "organisationtype STRING, "
        "orglocation STRING, "
        "locationids ARRAY<STRING>, "
        "createddate STRING"
    ),
    "content_catalog": (
        "identifier STRING, "
        "name STRING, "
        "channel STRING, "
        "status STRING, "
        "objecttype STRING, "
        "contenttype STRING, "
        "primarycategory STRING, "
        "mimetype STRING, "
        "userconsent STRING, "
        "totalquestions INT, "
        "organisation ARRAY<STRING>, "
        "keywords ARRAY<STRING>, "
        "createdfor ARRAY<STRING>, "
        "medium ARRAY<STRING>, "
        "lastupdatedon TIMESTAMP"
    ),
    "content_hierarchy": (
        "identifier STRING, "
        "hierarchy STRING"
    ),
    "user_accounts": (
        "id STRING, "
        "userid STRING, "
        "firstname STRING, "
        "lastname STRING, "
        "email STRING, "
        "phone STRING, "
        "rootorgid STRING, "
        "channel STRING, "
        "framework MAP<STRING, ARRAY<STRING>>, "
        "profilelocation STRING, "
        "profileusertypes STRING, "
        "status INT, "
        "isdeleted BOOLEAN, "
        "createddate STRING, "
        "updateddate STRING"
    ),
    "user_memberships": (
        "userid STRING, "
        "organisationid STRING, "
        "isdeleted BOOLEAN, "
        "orgjoindate STRING, "
        "roles ARRAY<STRING>"
    ),
    "user_consents": (
        "user_id STRING, "
        "consumer_id STRING, "
        "object_id STRING, "
        "object_type STRING, "
        "consumer_type STRING, "
        "status STRING, "
        "categories ARRAY<STRING>, "
        "created_on TIMESTAMP, "
        "last_updated_on TIMESTAMP, "
        "expiry TIMESTAMP"
    ),
    "course_batches": (
        "courseid STRING, "
        "batchid STRING, "
        "name STRING, "
        "status INT, "
        "startdate STRING, "
        "enddate STRING, "
        "enrollmentenddate STRING, "
        "start_date TIMESTAMP, "
        "end_date TIMESTAMP, "
        "enrollment_enddate TIMESTAMP, "
        "enrollmenttype STRING, "
        "createdfor ARRAY<STRING>, "
        "cert_templates MAP<STRING, MAP<STRING, STRING>>, "
        "createdby STRING, "
        "updateddate STRING"
    ),
    "user_enrolments": (
        "userid STRING, "
        "courseid STRING, "
        "batchid STRING, "
        "active BOOLEAN, "
        "status INT, "
        "contentstatus MAP<STRING, INT>, "
        "enrolleddate STRING, "
        "enrolled_date TIMESTAMP, "
        "completedon TIMESTAMP, "
        "completionpercentage INT, "
        "progress INT, "
        "certificates ARRAY<MAP<STRING, STRING>>, "
        "issued_certificates ARRAY<MAP<STRING, STRING>>, "
        "lastreadcontentid STRING, "
        "datetime TIMESTAMP"
    ),
    "assessment_attempts": (
        "user_id STRING, "
        "course_id STRING, "
        "batch_id STRING, "
        "content_id STRING, "
        "attempt_id STRING, "
        "created_on TIMESTAMP, "
        "grand_total STRING, "
        "last_attempted_on TIMESTAMP, "
        "question ARRAY<STRUCT<id: STRING, assess_ts: TIMESTAMP, max_score: DOUBLE, score: DOUBLE, type: STRING, title: STRING, description: STRING, duration: DOUBLE, resvalues: ARRAY<MAP<STRING, STRING>>, params: ARRAY<MAP<STRING, STRING>>>>, "
        "total_max_score DOUBLE, "
        "total_score DOUBLE, "
        "updated_on TIMESTAMP"
    ),
    "activity_aggregates": (
        "activity_type STRING, "
        "activity_id STRING, "
        "user_id STRING, "
        "context_id STRING, "
        "agg MAP<STRING, INT>, "
        "aggregates MAP<STRING, DOUBLE>, "
        "agg_last_updated MAP<STRING, TIMESTAMP>, "
        "agg_details ARRAY<STRING>"
    ),
    "telemetry_lines": (
        "line STRING, "
        "received_at TIMESTAMP"
    ),
    "export_requests": (
        "request_id STRING, "
        "tag STRING, "
        "job_id STRING, "
        "status STRING, "
        "request_data STRING, "
        "requested_by STRING, "
        "requested_channel STRING, "
        "dt_job_submitted TIMESTAMP, "
        "encryption_key STRING, "
        "iteration INT, "
        "processed_batches STRING, "
        "policy STRUCT<level: STRING, joblevels: MAP<STRING, STRING>, piifields: ARRAY<STRING>>"
    ),
}
