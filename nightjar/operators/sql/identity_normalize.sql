-- All four login sources in the common identity schema.
(SELECT id::VARCHAR AS event_ref, createdDateTime AS event_time, 'identity_authentication' AS event_type,
       'entra_id' AS source_system, lower(userPrincipalName) AS user_id, ipAddress AS src_ip,
       location.city AS city, location.countryOrRegion AS country,
       location.geoCoordinates.latitude::DOUBLE AS latitude, location.geoCoordinates.longitude::DOUBLE AS longitude,
       CASE WHEN status.errorCode = 0 THEN 'success' ELSE 'failure' END AS auth_result,
       CASE WHEN conditionalAccessStatus = 'success' THEN 'passed' ELSE 'unknown' END AS mfa_result,
       CASE WHEN deviceDetail.trustType IS NOT NULL AND deviceDetail.trustType <> '' THEN 'managed' ELSE 'unknown' END AS device_trust,
       'business_isp' AS asn_reputation,
       (CASE riskLevelAggregated WHEN 'none' THEN 0 WHEN 'low' THEN 15 WHEN 'medium' THEN 55 WHEN 'high' THEN 90 ELSE 0 END)::INTEGER AS risk_score
FROM entra_signins)
UNION ALL
(SELECT uuid::VARCHAR AS event_ref, published AS event_time, 'identity_authentication' AS event_type,
       'okta' AS source_system, lower(actor.alternateId) AS user_id, client.ipAddress AS src_ip,
       client.geographicalContext.city AS city, client.geographicalContext.country AS country,
       client.geographicalContext.geolocation.lat::DOUBLE AS latitude, client.geographicalContext.geolocation.lon::DOUBLE AS longitude,
       CASE WHEN outcome.result = 'SUCCESS' THEN 'success' ELSE 'failure' END AS auth_result,
       'not_challenged' AS mfa_result, 'unknown' AS device_trust,
       CASE WHEN contains(lower(securityContext.asOrg), 'hosting') THEN 'hosting_provider' ELSE 'unknown' END AS asn_reputation,
       coalesce(CASE WHEN regexp_full_match(trim(debugContext.debugData.riskScore), '[+-]?[0-9]+')
                     THEN TRY_CAST(trim(debugContext.debugData.riskScore) AS INTEGER) END, 0)::INTEGER AS risk_score
FROM okta_events)
UNION ALL
(SELECT session_id::VARCHAR AS event_ref, "timestamp" AS event_time, 'identity_authentication' AS event_type,
       'vpn' AS source_system, lower(username) AS user_id, remote_ip AS src_ip, geo_city AS city, geo_country AS country,
       geo_lat::DOUBLE AS latitude, geo_lon::DOUBLE AS longitude,
       CASE WHEN result = 'allow' THEN 'success' ELSE 'failure' END AS auth_result,
       coalesce(mfa, 'unknown') AS mfa_result, coalesce(device_posture, 'unknown') AS device_trust,
       coalesce(asn_reputation, 'unknown') AS asn_reputation, coalesce(risk, 0)::INTEGER AS risk_score
FROM vpn_logins)
UNION ALL
(SELECT record_id::VARCHAR AS event_ref, TimeCreated AS event_time, 'identity_authentication' AS event_type,
       'active_directory' AS source_system,
       lower(CASE WHEN contains(TargetUserName, '@') THEN TargetUserName ELSE TargetUserName || '@example.com' END) AS user_id,
       IpAddress AS src_ip, geo.city AS city, geo.country AS country, geo.lat::DOUBLE AS latitude, geo.lon::DOUBLE AS longitude,
       CASE WHEN Status = '0x0' THEN 'success' ELSE 'failure' END AS auth_result,
       'not_applicable' AS mfa_result, 'managed' AS device_trust, 'internal' AS asn_reputation, 5::INTEGER AS risk_score
FROM ad_logons)
