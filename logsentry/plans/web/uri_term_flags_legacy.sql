SELECT event_key, term_flags FROM web_features_legacy
