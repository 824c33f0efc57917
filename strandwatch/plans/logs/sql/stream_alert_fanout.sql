-- with: subscriptions, messages
SELECT config_id, out_topic, label, line FROM subscriptions JOIN messages USING (topic) WHERE severity <= threshold
