SELECT entity, month, std_avg AS element_0, std_min AS element_1, std_max AS element_2 FROM points
