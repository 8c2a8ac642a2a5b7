SELECT
    event_key, ts, index_name, doc_type, log_name, event_id, process_id,
    coalesce(beat.name, '') AS beat_name, coalesce(beat.hostname, '') AS beat_hostname,
    if(event_data['ProcessId'] NOT IN ('', '-'), process.decoded, '') AS data_process_id,
    if(event_data['SubjectLogonId'] NOT IN ('', '-'), logon.decoded, '') AS data_subject_logon_id,
    coalesce(nullif(event_data['HandleId'], '-'), '') AS data_handle_id,
    coalesce(nullif(event_data['ProcessName'], '-'), '') AS data_process_name,
    coalesce(nullif(event_data['Service'], '-'), '') AS data_service,
    coalesce(nullif(event_data['PrivilegeList'], '-'), '') AS data_privilege_list,
    (coalesce(len([
        entry FOR entry IN map_entries(event_data)
        IF entry.key NOT IN ('ProcessId', 'SubjectLogonId') AND entry.value NOT IN ('', '-')
    ]), 0) + list_count([process.decoded, logon.decoded]))::INTEGER AS n_values
FROM security_events
LEFT JOIN hex_numbers AS process ON process.raw_value = event_data['ProcessId']
LEFT JOIN hex_numbers AS logon ON logon.raw_value = event_data['SubjectLogonId']
