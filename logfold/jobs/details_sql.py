"""DuckDB SQL equivalents of the jobs in ``jobs.details``."""

from logfold.jobs import records_sql
from logfold.jobs.records_sql import AUDIT_EVENTS, FLOWS, from_iso, from_seconds

_FLOW_BASE_COLUMNS = f"""
    coalesce(srcport, 0)::BIGINT AS srcport, coalesce(srcaddr, '0.0.0.0') AS srcaddr,
    coalesce(interface_id, 'Unknown') AS src_interface_uid,
    coalesce(dstport, 0)::BIGINT AS dstport, coalesce(dstaddr, '0.0.0.0') AS dstaddr,
    coalesce(packets, 0) AS packets, coalesce(bytes, 0) AS bytes,
    event_time, event_time AS start_time, event_time AS interval_start_time,
    {from_seconds("end_epoch")} AS end_time, coalesce(log_status, 'Unknown') AS status_code"""
_FLOW_DETAIL_COLUMNS = f"""{_FLOW_BASE_COLUMNS},
    coalesce(action, 'Unknown') AS action, coalesce(account_id, 'Unknown') AS account_id"""
_FLOW_PROTOCOL_COLUMNS = f"""{_FLOW_BASE_COLUMNS},
    coalesce(version, 0)::BIGINT AS version, coalesce(action, 'Unknown') AS action,
    coalesce(protocol::VARCHAR, 'Unknown') AS protocol_num,
    coalesce(account_id, 'Unknown') AS account_id"""

VPC_DETAIL = f"SELECT {_FLOW_DETAIL_COLUMNS} FROM {FLOWS}"

VPC_DETAIL_PROTOCOL = f"SELECT {_FLOW_PROTOCOL_COLUMNS} FROM {FLOWS}"

VPC_DETAIL_EXTENDED = f"""SELECT {_FLOW_PROTOCOL_COLUMNS},
    coalesce(pkt_src_aws_service, 'Unknown') AS pkt_src_aws_service,
    coalesce(vpc_id, 'Unknown') AS src_vpc_uid,
    coalesce(instance_id, 'Unknown') AS src_instance_uid,
    coalesce(subnet_id, 'Unknown') AS src_subnet_uid,
    coalesce(pkt_dst_aws_service, 'Unknown') AS pkt_dst_aws_service,
    coalesce(flow_direction, 'Unknown') AS flow_direction,
    coalesce(type, 'Unknown') AS type_name,
    coalesce(traffic_path, 0)::BIGINT AS traffic_path,
    coalesce(az_id, 'Unknown') AS az_id,
    coalesce(region, 'Unknown') AS region,
    coalesce(sublocation_type, 'Unknown') AS sublocation_type,
    coalesce(tcp_flags, 0)::VARCHAR AS tcp_flags,
    coalesce(sublocation_id, 'Unknown') AS sublocation_id
    FROM {FLOWS}"""

VPC_DETAIL_SINCE = f"""{VPC_DETAIL}
    WHERE event_time BETWEEN TIMESTAMP '2025-03-31 00:00:00' AND TIMESTAMP '2025-04-01 18:00:00'"""

VPC_DETAIL_STREAM = f"SELECT {_FLOW_DETAIL_COLUMNS} FROM {records_sql.FLOW_LINES}"

VPC_LOG_GROUP_DETAIL = (
    f"SELECT {_FLOW_PROTOCOL_COLUMNS} FROM {records_sql.FLOW_MESSAGES}"
)

_AUDIT_DETAIL_COLUMNS = """
    identity_type, identity_arn, identity_invokedby, eventversion, event_time, eventsource,
    eventname, eventcategory, eventtype, eventid, awsregion, sourceipaddress, useragent,
    requestparameters AS requestparameter, responseelements, requestid, resources,
    TRY_CAST(readonly AS BOOLEAN) AS readonly, recipientaccountid, sharedeventid"""

CLOUDTRAIL_DETAIL = f"SELECT {_AUDIT_DETAIL_COLUMNS} FROM {AUDIT_EVENTS}"

CLOUDTRAIL_LOG_GROUP_DETAIL = (
    f"SELECT {_AUDIT_DETAIL_COLUMNS} FROM {records_sql.AUDIT_MESSAGE_EVENTS}"
)

CLOUDTRAIL_DETAIL_WIDE = f"""SELECT
    identity_type, identity_principalid, identity_arn, identity_accountid, identity_invokedby,
    identity_accesskeyid, identity_username, mfaauthenticated,
    {from_iso("creationdate")} AS creationdate,
    issuer_type, issuer_principalid, issuer_arn, issuer_accountid, issuer_username, ec2roledelivery,
    eventversion, event_time, eventsource, eventname, eventcategory, eventtype, eventid, awsregion,
    sourceipaddress, useragent, errorcode, errormessage, requestparameters AS requestparameter,
    responseelements, additionaleventdata, requestid, resources, apiversion, readonly,
    recipientaccountid, serviceeventdetails, sharedeventid, vpcendpointid,
    tlsversion AS tls_version, ciphersuite AS cipher_suite,
    clientprovidedhostheader AS client_provided_host_header
    FROM {AUDIT_EVENTS}"""

CLOUDTRAIL_DEDUPE_EVENTS = """
    SELECT eventid, eventtime, eventsource, eventname, awsregion, sourceipaddress, delivered_at,
           if(eventid IS NULL, 1, count(*) OVER (PARTITION BY eventid)) AS copies
    FROM cloudtrail_events
    QUALIFY eventid IS NULL OR 1 = row_number() OVER (
        PARTITION BY eventid
        ORDER BY delivered_at, eventtime NULLS LAST, eventsource NULLS LAST, eventname NULLS LAST,
                 awsregion NULLS LAST, sourceipaddress NULLS LAST)"""

WAF_DETAIL = f"""SELECT
    event_time, formatversion, webaclid, terminatingruleid, terminatingruletype, action,
    httpsourcename, httpsourceid, rulegrouplist, ratebasedrulelist, nonterminatingmatchingrules,
    requestheadersinserted, responsecodesent, country, httpmethod, uri, clientip, labels,
    captcharesponse, challengeresponse, ja3fingerprint
    FROM {records_sql.REQUESTS}"""

WAF_DETAIL_STREAM = WAF_DETAIL
