SELECT id, delivery_no, nights AS durationOfStay, stay_type FROM stays
