-- Messages on cell voltage topics (electrolyser/+/+/cell/#).
SELECT received_at, topic, payload FROM telemetry
WHERE len(string_split(topic, '/')) >= 5
  AND string_split(topic, '/')[1] = 'electrolyser' AND string_split(topic, '/')[4] = 'cell'
