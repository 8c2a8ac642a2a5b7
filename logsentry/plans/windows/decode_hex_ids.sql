SELECT
    event_key, if(event_data['ProcessId'] = '', '', process.decoded) AS data_process_id,
    if(event_data['SubjectLogonId'] = '', '', logon.decoded) AS data_subject_logon_id
FROM security_events
LEFT JOIN hex_numbers AS process ON process.raw_value = event_data['ProcessId']
LEFT JOIN hex_numbers AS logon ON logon.raw_value = event_data['SubjectLogonId']
