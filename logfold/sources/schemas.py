"""Schema definitions for the four log families.

Field names match the source logs exactly, because JSON keys are case-sensitive. In the schema
specs below, a dict defines a struct and a single-element list defines an array.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

# Column for the time a record's file arrived in storage, in sources that track it.
DELIVERED_AT = "delivered_at"

# Audit event fields whose structure varies by API. They are stored as JSON strings.
PAYLOAD_FIELDS = (
    "requestParameters",
    "responseElements",
    "additionalEventData",
    "serviceEventDetails",
)


def build_schema(spec: dict) -> StructType:
    """Build a ``StructType`` from a spec of nested dicts and lists."""
    return StructType(
        [
            StructField(name, _build_data_type(field_spec))
            for name, field_spec in spec.items()
        ]
    )


def _build_data_type(spec: dict | list | DataType) -> DataType:
    if isinstance(spec, dict):
        return build_schema(spec)
    if isinstance(spec, list):
        return ArrayType(_build_data_type(spec[0]))
    return spec


def string_fields(*names: str) -> dict:
    """Return a schema spec with a string field for each name."""
    return dict.fromkeys(names, STRING)


# The 14 fields of a VPC flow log line, in positional order.
VPC_LINE = build_schema(
    {
        "version": INT,
        **string_fields("account_id", "interface_id", "srcaddr", "dstaddr"),
        "srcport": INT,
        "dstport": INT,
        "protocol": LONG,
        "packets": LONG,
        "bytes": LONG,
        "start": LONG,
        "end": LONG,
        **string_fields("action", "log_status"),
    }
)

# Extended flow record, delivered as Parquet: the base fields followed by network topology fields.
VPC_EXTENDED = build_schema(
    {
        **{field.name: field.dataType for field in VPC_LINE},
        **string_fields("vpc_id", "subnet_id", "instance_id"),
        "tcp_flags": INT,
        **string_fields("type", "pkt_srcaddr", "pkt_dstaddr", "region", "az_id"),
        **string_fields("sublocation_type", "sublocation_id"),
        **string_fields("pkt_src_aws_service", "pkt_dst_aws_service", "flow_direction"),
        "traffic_path": INT,
    }
)

_TLS_DETAILS = string_fields("tlsVersion", "cipherSuite", "clientProvidedHostHeader")

# Audit event with the full user identity. Payloads vary by API, so they remain JSON strings.
CLOUDTRAIL_FULL = build_schema(
    {
        "eventVersion": STRING,
        "userIdentity": {
            **string_fields("type", "principalId", "arn", "accountId"),
            **string_fields("invokedBy", "accessKeyId", "userName"),
            "sessionContext": {
                "attributes": string_fields("mfaAuthenticated", "creationDate"),
                "sessionIssuer": string_fields(
                    "type", "principalId", "arn", "accountId", "userName"
                ),
                "ec2RoleDelivery": STRING,
                "webIdFederationData": MapType(STRING, STRING),
            },
        },
        **string_fields("eventTime", "eventSource", "eventName", "awsRegion"),
        **string_fields("sourceIPAddress", "userAgent", "errorCode", "errorMessage"),
        **string_fields("requestParameters", "responseElements", "additionalEventData"),
        **string_fields("requestID", "eventID"),
        "resources": [string_fields("ARN", "accountId", "type")],
        **string_fields("eventType", "apiVersion", "readOnly", "recipientAccountId"),
        **string_fields(
            "serviceEventDetails", "sharedEventID", "vpcEndpointId", "eventCategory"
        ),
        "tlsDetails": _TLS_DETAILS,
    }
)

# Audit event with a minimal user identity and typed payloads for object storage calls.
CLOUDTRAIL_COMPACT = build_schema(
    {
        "eventVersion": STRING,
        "userIdentity": string_fields("type", "invokedBy"),
        **string_fields("eventTime", "eventSource", "eventName", "awsRegion"),
        **string_fields("sourceIPAddress", "userAgent"),
        "requestParameters": string_fields("bucketName", "Host", "acl"),
        "responseElements": STRING,
        "additionalEventData": {
            "AuthenticationMethod": STRING,
            "bytesTransferredIn": INT,
            "bytesTransferredOut": INT,
            **string_fields("CipherSuite", "SignatureVersion", "x_amz_id_2"),
        },
        **string_fields("requestID", "eventID"),
        "readOnly": BOOLEAN,
        "resources": [string_fields("accountId", "ARN", "type")],
        "eventType": STRING,
        "managementEvent": BOOLEAN,
        **string_fields("recipientAccountId", "sharedEventID", "eventCategory"),
        "tlsDetails": _TLS_DETAILS,
    }
)

# Audit fields available in a log group, with typed payloads for role assumption calls.
CLOUDTRAIL_LOG_GROUP = build_schema(
    {
        **string_fields("awsRegion", "eventCategory", "eventID", "eventName"),
        **string_fields("eventSource", "eventTime", "eventType", "eventVersion"),
        "managementEvent": BOOLEAN,
        "readOnly": BOOLEAN,
        **string_fields("recipientAccountId", "requestID"),
        "requestParameters": {
            "durationSeconds": LONG,
            **string_fields("roleArn", "roleSessionName"),
        },
        "resources": [string_fields("accountId", "ARN", "type")],
        "responseElements": {
            "assumedRoleUser": string_fields("arn", "assumedRoleId"),
            "credentials": string_fields("accessKeyId", "expiration", "sessionToken"),
        },
        **string_fields("sharedEventID", "sourceIPAddress", "userAgent"),
        "userIdentity": string_fields("invokedBy", "type"),
    }
)

# A web request and the WAF action taken. The timestamp may be a number or a numeric string.
WAF = build_schema(
    {
        **string_fields("timestamp", "webaclId", "action"),
        "formatVersion": INT,
        "httpRequest": {
            **string_fields("clientIp", "country"),
            "headers": [string_fields("name", "value")],
            **string_fields("uri", "args", "httpVersion", "httpMethod", "requestId"),
        },
        **string_fields("httpSourceId", "httpSourceName"),
        "requestBodySize": INT,
        "requestBodySizeInspectedByWAF": INT,
        **string_fields("terminatingRuleId", "terminatingRuleType"),
        "ruleGroupList": [string_fields("ruleId", "ruleAction")],
        "rateBasedRuleList": [string_fields("ruleId")],
        "nonTerminatingMatchingRules": [string_fields("ruleId")],
        "requestHeadersInserted": [string_fields("name", "value")],
        "responseCodeSent": INT,
        "labels": [string_fields("name")],
        **string_fields("captchaResponse", "challengeResponse", "ja3Fingerprint"),
    }
)

# A network firewall alert or a unidirectional flow record.
FIREWALL = build_schema(
    {
        **string_fields("firewall_name", "availability_zone", "event_timestamp"),
        "event": {
            **string_fields("timestamp", "event_type"),
            "flow_id": LONG,
            "src_ip": STRING,
            "src_port": INT,
            "dest_ip": STRING,
            "dest_port": INT,
            **string_fields("proto", "app_proto"),
            "tcp": {"tcp_flags": STRING, "syn": BOOLEAN, "ack": BOOLEAN},
            "netflow": {
                "pkts": LONG,
                "bytes": LONG,
                **string_fields("start", "end"),
                "age": INT,
                "min_ttl": INT,
                "max_ttl": INT,
            },
            "alert": string_fields("action", "signature_id", "signature"),
            "http": string_fields("hostname", "url", "http_user_agent"),
            "tls": string_fields("sni"),
        },
    }
)

# Message envelope in a JSON log group export. Nested messages are read as JSON strings.
LOG_EXPORT = build_schema(
    string_fields("ingestionTime", "log", "logStream", "message", "@message")
)
