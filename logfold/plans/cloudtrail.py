"""View definitions for CloudTrail API audit events.

Stored column names and default values match what audit dashboards and saved searches expect.
"""

from dataclasses import replace

from logfold.operators.fields import ISO_TIME, Field
from logfold.plans.views import DetailView, Measure, RollupView

NAMESPACE = "aws.cloudtrail"

_SESSION = "userIdentity.sessionContext"
_ISSUER = f"{_SESSION}.sessionIssuer"

TIME = Field("event_time", "eventTime", ISO_TIME, stored="@timestamp")

# All leaf fields of an audit event, in schema order, with short names and unmodified values.
LEAVES = (
    Field("eventversion", "eventVersion"),
    Field("identity_type", "userIdentity.type"),
    Field("identity_principalid", "userIdentity.principalId"),
    Field("identity_arn", "userIdentity.arn"),
    Field("identity_accountid", "userIdentity.accountId"),
    Field("identity_invokedby", "userIdentity.invokedBy"),
    Field("identity_accesskeyid", "userIdentity.accessKeyId"),
    Field("identity_username", "userIdentity.userName"),
    Field("mfaauthenticated", f"{_SESSION}.attributes.mfaAuthenticated"),
    Field("creationdate", f"{_SESSION}.attributes.creationDate"),
    Field("issuer_type", f"{_ISSUER}.type"),
    Field("issuer_principalid", f"{_ISSUER}.principalId"),
    Field("issuer_arn", f"{_ISSUER}.arn"),
    Field("issuer_accountid", f"{_ISSUER}.accountId"),
    Field("issuer_username", f"{_ISSUER}.userName"),
    Field("ec2roledelivery", f"{_SESSION}.ec2RoleDelivery"),
    Field("eventtime", "eventTime"),
    Field("eventsource", "eventSource"),
    Field("eventname", "eventName"),
    Field("awsregion", "awsRegion"),
    Field("sourceipaddress", "sourceIPAddress"),
    Field("useragent", "userAgent"),
    Field("errorcode", "errorCode", stored="errorCode"),
    Field("errormessage", "errorMessage", stored="errorMessage"),
    Field(
        "requestparameters", "requestParameters", stored=f"{NAMESPACE}.requestParameter"
    ),
    Field("responseelements", "responseElements"),
    Field("additionaleventdata", "additionalEventData"),
    Field("requestid", "requestId"),
    Field("eventid", "eventId"),
    Field("resources", type="array<struct<arn:string,accountid:string,type:string>>"),
    Field("eventtype", "eventType"),
    Field("apiversion", "apiVersion"),
    Field("readonly", "readOnly"),
    Field("recipientaccountid", "recipientAccountId"),
    Field("serviceeventdetails", "serviceEventDetails"),
    Field("sharedeventid", "sharedEventId"),
    Field("vpcendpointid", "vpcEndpointId"),
    Field("eventcategory", "eventCategory"),
    Field("tlsversion", "tlsDetails.tlsVersion"),
    Field("ciphersuite", "tlsDetails.cipherSuite"),
    Field("clientprovidedhostheader", "tlsDetails.clientProvidedHostHeader"),
)
_LEAVES_BY_NAME = {field.name: field for field in LEAVES}


def leaves(*names: str) -> tuple[Field, ...]:
    """Look up leaf fields by their short names."""
    return tuple(_LEAVES_BY_NAME[name] for name in names)


def _tls_field(leaf_name: str, name: str) -> Field:
    return replace(
        _LEAVES_BY_NAME[leaf_name], name=name, stored=f"{NAMESPACE}.tlsDetails.{name}"
    )


# The rollup's grouping keys in order, each mapped to its default for missing values.
_KEY_DEFAULTS = {
    "identity_type": "UNKNOWN_TYPE",
    "identity_accountid": "UNKNOWN_ID",
    "issuer_username": "UNKNOWN_USERNAME",
    "issuer_arn": "UNKNOWN_ARN",
    "issuer_type": "UNKNOWN_TYPE",
    "awsregion": "UNKNOWN_REGION",
    "sourceipaddress": "0.0.0.0",
    "eventsource": "UNKNOWN_SOURCE",
    "eventname": "UNKNOWN_NAME",
    "eventcategory": "UNKNOWN_CATEGORY",
}

# Five-minute API call counts by identity, region, source and API, with defaults for missing keys.
ROLLUP = RollupView(
    namespace=NAMESPACE,
    time=TIME,
    keys=tuple(
        replace(_LEAVES_BY_NAME[name], default=default)
        for name, default in _KEY_DEFAULTS.items()
    ),
    measures=(Measure("event_count", aggregate="count"),),
)

# The same rollup with nulls preserved. The dashboard uses it to keep defaults out of rankings.
ROLLUP_NULLABLE = ROLLUP.keeping_nulls()

# A much smaller rollup, without the keys that identify the caller and its location.
ROLLUP_COMPACT = ROLLUP_NULLABLE.with_keys(
    "identity_type", "eventsource", "eventname", "eventcategory"
)

# Grouped by the read-only flag and the keys used by the dashboard's filter controls.
ROLLUP_READ_WRITE = replace(
    ROLLUP_NULLABLE,
    keys=leaves(
        "identity_accountid", "awsregion", "eventsource", "eventcategory", "readonly"
    ),
)

_API_CALL_FIELDS = (
    _LEAVES_BY_NAME["eventversion"],
    TIME,
    *leaves("eventsource", "eventname", "eventcategory", "eventtype", "eventid"),
    *leaves("awsregion", "sourceipaddress"),
)
_REQUEST_PARAMETER = replace(
    _LEAVES_BY_NAME["requestparameters"], name="requestparameter"
)

# One row per event, with the fields available in a log group.
DETAIL = DetailView(
    namespace=NAMESPACE,
    time=TIME,
    fields=(
        *leaves("identity_type", "identity_arn", "identity_invokedby"),
        *_API_CALL_FIELDS,
        _LEAVES_BY_NAME["useragent"],
        _REQUEST_PARAMETER,
        *leaves("responseelements", "requestid", "resources"),
        replace(_LEAVES_BY_NAME["readonly"], type="boolean"),
        *leaves("recipientaccountid", "sharedeventid"),
    ),
)

# One row per event, including session, error and TLS fields.
DETAIL_WIDE = replace(
    DETAIL,
    fields=(
        *leaves(
            "identity_type",
            "identity_principalid",
            "identity_arn",
            "identity_accountid",
        ),
        *leaves("identity_invokedby", "identity_accesskeyid", "identity_username"),
        _LEAVES_BY_NAME["mfaauthenticated"],
        replace(_LEAVES_BY_NAME["creationdate"], type=ISO_TIME),
        *leaves("issuer_type", "issuer_principalid", "issuer_arn", "issuer_accountid"),
        *leaves("issuer_username", "ec2roledelivery"),
        *_API_CALL_FIELDS,
        replace(_LEAVES_BY_NAME["useragent"], stored="userAgent"),
        *leaves("errorcode", "errormessage"),
        _REQUEST_PARAMETER,
        *leaves(
            "responseelements",
            "additionaleventdata",
            "requestid",
            "resources",
            "apiversion",
        ),
        *leaves(
            "readonly", "recipientaccountid", "serviceeventdetails", "sharedeventid"
        ),
        _LEAVES_BY_NAME["vpcendpointid"],
        _tls_field("tlsversion", "tls_version"),
        _tls_field("ciphersuite", "cipher_suite"),
        _tls_field("clientprovidedhostheader", "client_provided_host_header"),
    ),
)
