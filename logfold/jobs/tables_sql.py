"""DuckDB SQL equivalents of the jobs in ``jobs.tables``."""

from logfold.jobs import records_sql
from logfold.jobs.records_sql import (
    json_boolean,
    json_struct_array,
    json_number,
    json_string_columns,
)

VPC_TEXT_TABLE = f"SELECT * EXCLUDE (event_time) FROM {records_sql.FLOW_LINES}"

CLOUDTRAIL_FULL_TABLE = (
    f"SELECT * EXCLUDE (event_time) FROM {records_sql.AUDIT_FILE_EVENTS}"
)

_EXTRA = "$.additionalEventData"
_RESOURCES = json_struct_array("$.resources", "accountId", "ARN", "type")

CLOUDTRAIL_FLAT_TABLE = f"""SELECT
    {json_string_columns("$", "eventVersion")},
    {json_string_columns("$.userIdentity", "type", "invokedBy", prefix="useridentity_")},
    {json_string_columns("$", "eventTime", "eventSource", "eventName", "awsRegion")},
    {json_string_columns("$", "sourceIPAddress", "userAgent")},
    {json_string_columns("$.requestParameters", "bucketName", "Host", "acl", prefix="requestparameters_")},
    {json_string_columns("$", "responseElements")},
    {json_string_columns(_EXTRA, "AuthenticationMethod", prefix="additionaleventdata_")},
    {json_number(_EXTRA + ".bytesTransferredIn")} AS additionaleventdata_bytestransferredin,
    {json_number(_EXTRA + ".bytesTransferredOut")} AS additionaleventdata_bytestransferredout,
    {json_string_columns(_EXTRA, "CipherSuite", "SignatureVersion", prefix="additionaleventdata_")},
    {json_string_columns(_EXTRA, "x_amz_id_2", prefix="additionaleventdata_")},
    {json_string_columns("$", "requestID", "eventID")},
    {json_boolean("$.readOnly")} AS readonly,
    [r.accountid FOR r IN resources] AS resources_accountid,
    [r.arn FOR r IN resources] AS resources_arn,
    [r.type FOR r IN resources] AS resources_type,
    {json_string_columns("$", "eventType")},
    {json_boolean("$.managementEvent")} AS managementevent,
    {json_string_columns("$", "recipientAccountId", "sharedEventID", "eventCategory")},
    {json_string_columns("$.tlsDetails", "tlsVersion", "cipherSuite", prefix="tlsdetails_")},
    {json_string_columns("$.tlsDetails", "clientProvidedHostHeader", prefix="tlsdetails_")}
    FROM (SELECT record, {_RESOURCES} AS resources FROM {records_sql.AUDIT_FILE_JSON})"""

WAF_JSON_TABLE = f"SELECT * EXCLUDE (event_time) FROM {records_sql.REQUEST_LINES}"

FIREWALL_JSON_TABLE = f"SELECT * FROM {records_sql.FIREWALL_FILE_RECORDS}"
