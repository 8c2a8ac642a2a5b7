SELECT event_key, status_flags FROM web_features
