SELECT leg_id, punctual_departure, punctual_arrival, delay_class, resolved, scope, nature, route FROM flight_fact
