SELECT user_agent FROM agent_allowlist WHERE regexp_matches(user_agent, '[^\t-\r\x85\pZ]')
