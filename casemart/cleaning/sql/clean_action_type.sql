SELECT raw, clean FROM listed_value_maps WHERE field = 'action_type'
